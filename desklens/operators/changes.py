"""Change data capture (CDC): current ticket versions and reports on the change history.

A ticket's changes are ordered by ``updated_at``, then ``update_id``. Any change supersedes the
export. A *version* is a ticket's columns plus those two and ``deleted``. Deleted versions are
kept as tombstones so that an older, late-arriving change cannot restore a deleted ticket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, TimestampType

from desklens import schema
from desklens.functions import clock, measures, sla
from desklens.operators.filters import filter_not_null
from desklens.operators.ordered import (
    OrderedGroups,
    group_size,
    next_row,
    previous_row,
    row_number,
    with_previous_row,
)
from desklens.operators.ranking import aggregate_by_id

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
ABSENT = "Absent"
CHANGE_ORDER = ("updated_at", "update_id")
TICKET_COLUMNS = tuple(schema.TICKET.names[1:])
VERSION_FIELDS = schema.columns(
    updated_at=TimestampType(), update_id=LongType(), deleted=BooleanType()
)


def is_insert() -> Column:
    """Return whether a change inserts a new ticket."""
    return col("change_type") == INSERT


def is_delete() -> Column:
    """Return whether a change deletes its ticket."""
    return col("change_type") == DELETE


def export_to_versions(
    tickets: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Convert exported rows to baseline versions that any change supersedes."""
    return tickets.select("ticket_id", *columns).withColumns(
        {
            "updated_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
    )


def get_latest_versions(
    feed: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Return the latest version of each ticket in the feed. Supports streaming input."""
    version = struct(*columns, *CHANGE_ORDER, is_delete().alias("deleted"))
    latest = max_by(version, struct(*CHANGE_ORDER)).alias("latest")
    return aggregate_by_id(feed, "ticket_id", latest).select("ticket_id", "latest.*")


def apply_change_feed(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to the export, returning one row per remaining ticket."""
    latest = get_latest_versions(feed.unionByName(tickets, allowMissingColumns=True))
    return latest.where(~col("deleted").eqNullSafe(True)).select(schema.TICKET.names)


def filter_newer_versions(
    incoming: DataFrame, stored: DataFrame, previous_columns: Sequence[str]
) -> DataFrame:
    """Keep incoming versions that are newer than the stored ones or belong to new tickets.

    ``previous`` holds the ``previous_columns`` and ``deleted`` flag of the replaced version.
    """
    existing = stored.select(
        "ticket_id",
        struct(*CHANGE_ORDER).alias("held"),
        struct(*previous_columns, "deleted").alias("previous"),
    )
    is_newer = col("held").isNull() | (struct(*CHANGE_ORDER) > col("held"))
    return incoming.join(existing, "ticket_id", "left").where(is_newer).drop("held")


def sla_restatement(
    tickets: DataFrame, feed: DataFrame, limits: sla.Limits = sla.SLA_LIMITS
) -> DataFrame:
    """Count tickets by SLA status before and after the feed, using :data:`ABSENT` if missing."""
    status = sla.sla_status(sla.resolution_hours(), limits)
    exported = tickets.select("ticket_id", status.alias("before"))
    status_after = when(is_delete(), ABSENT).otherwise(status).alias("after")
    changes = feed.select(
        "ticket_id", struct(*CHANGE_ORDER).alias("moment"), status_after
    )
    status_pairs = aggregate_by_id(
        exported.unionByName(changes, allowMissingColumns=True),
        "ticket_id",
        F.max("before").alias("before"),
        max_by("after", "moment").alias("after"),
    )
    return status_pairs.groupBy(
        coalesce("before", lit(ABSENT)).alias("sla_before"),
        coalesce("after", "before").alias("sla_after"),
    ).agg(count("*").alias("tickets"))


def status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ticket status and priority. A delete closes the period."""
    state_columns = ["deleted", "status", "priority"]
    state_changes = (
        _group_changes_by_ticket(feed.withColumn("deleted", is_delete()), state_columns)
        .with_columns(
            number=row_number(), total=group_size(), before=previous_row(*state_columns)
        )
        .where(~struct(*state_columns).eqNullSafe(col("before")))
        .with_columns(end=next_row("updated_at", "number"))
    )
    return state_changes.rows.where(~col("deleted")).select(
        "update_id",
        "ticket_id",
        "status",
        "priority",
        col("updated_at").alias("valid_from"),
        col("end.updated_at").alias("valid_to"),
        (coalesce("end.number", col("total") + 1) - col("number")).alias("changes"),
    )


def daily_status_counts(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Count tickets per status at the end of each UTC day in the feed's date range.

    An exported ticket keeps its exported status until its first change. Each change decrements
    the previous status and increments the new one, so cost does not grow with time in a status.
    """
    events = with_previous_row(
        _union_export_and_changes(tickets, feed, ["status"]),
        ["ticket_id"],
        CHANGE_ORDER,
    )
    decrement = struct("before.status", when(_existed_before(), -1).alias("step"))
    increment = struct("status", when(is_delete(), None).otherwise(1).alias("step"))
    first_day, last_day = (
        feed.agg(clock.utc_date(agg_func("updated_at"))).scalar()
        for agg_func in (F.min, F.max)
    )
    day = coalesce(clock.utc_date("updated_at"), first_day).alias("day")
    deltas = (
        filter_not_null(
            events.select(day, inline(array(decrement, increment))), "day", "step"
        )
        .groupBy("status", "day")
        .agg(F.sum("step").alias("net"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    end_day = coalesce(date_sub(lead("day").over(status_window), 1), last_day)
    counts = deltas.withColumns(
        {"tickets": F.sum("net").over(status_window), "until": end_day}
    )
    exploded_day = explode(sequence("day", "until")).alias("day")
    return counts.where(col("tickets") > 0).select(exploded_day, "status", "tickets")


def audit_feed(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per change and violated ``rule``, with the previous change's id."""
    change_type = col("change_type")
    existed = _existed_before()
    is_update_or_delete = change_type.isin(UPDATE, DELETE)
    is_first = col("before").isNull()
    rules = {
        "unknown_type": ~change_type.isin(INSERT, UPDATE, DELETE),
        "insert_of_existing": is_insert() & existed,
        "missing_insert": is_update_or_delete & is_first,
        "after_delete": is_update_or_delete & ~is_first & ~existed,
        "same_time": col("updated_at") == col("before.updated_at"),
        "received_early": col("received_at") < col("updated_at"),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in rules.items()))
    )
    events = with_previous_row(
        _union_export_and_changes(tickets, feed, ["received_at"]),
        ["ticket_id"],
        CHANGE_ORDER,
    )
    return filter_not_null(events, "update_id").select(
        "update_id",
        explode(violations).alias("rule"),
        "ticket_id",
        "updated_at",
        col("before.update_id").alias("previous_update_id"),
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count transitions between statuses, with the average time spent in the previous status."""
    status_changes = (
        _group_changes_by_ticket(
            filter_not_null(feed, "status").where(~is_delete()), ["status"]
        )
        .with_columns(before=previous_row("status"))
        .where(~col("status").eqNullSafe(col("before.status")))
        .with_columns(left=previous_row("status", "updated_at"))
    )
    wait_micros = clock.elapsed_micros("left.updated_at", "updated_at")
    transitions = (
        filter_not_null(status_changes.rows, "left")
        .groupBy(
            col("left.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("ticket_id").alias("tickets"),
            (avg(wait_micros) / clock.MICROS_PER_HOUR).alias("avg_wait_hours"),
        )
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.withColumn(
        "share_pct", measures.percent("moves", outgoing_total)
    )


def reopen_escalation_rates(feed: DataFrame) -> DataFrame:
    """Compute the share of tickets ever escalated or reopened, grouped by latest category."""
    status = col("status")
    sort_key = struct(*CHANGE_ORDER)
    first_finished = F.min(when(status.isin(*schema.FINISHED_STATUSES), sort_key))
    last_open = F.max(when(status.isin(*schema.OPEN_STATUSES), sort_key))
    ticket_flags = aggregate_by_id(
        feed.where(~is_delete()),
        "ticket_id",
        max_by("issue_category", sort_key).alias("issue_category"),
        bool_or(status == "Escalated").alias("escalated"),
        (first_finished < last_open).alias("reopened"),
    )
    counts = ticket_flags.groupBy("issue_category").agg(
        count("*").alias("tickets"),
        count_if("escalated").alias("escalated"),
        count_if("reopened").alias("reopened"),
    )
    return counts.withColumns(
        {
            "escalation_rate": measures.percent("escalated", "tickets"),
            "reopen_rate": measures.percent("reopened", "tickets"),
        }
    )


def triage_corrections(feed: DataFrame) -> DataFrame:
    """Measure how often a new ticket's final category or priority differs from its initial one.

    A ticket's first insert is compared with its last change that is not a delete.
    """
    fields = ["issue_category", "priority"]
    sort_key = struct(*CHANGE_ORDER)
    first_and_last = aggregate_by_id(
        feed.where(~is_delete()),
        "ticket_id",
        min_by(struct(*fields), when(is_insert(), sort_key)).alias("filed"),
        max_by(struct(*fields), sort_key).alias("last"),
    )
    comparisons = array(
        *(
            struct(
                lit(field).alias("field"),
                col("filed")[field].alias("filed_as"),
                col("last")[field].alias("corrected_to"),
            )
            for field in fields
        )
    )
    pairs = filter_not_null(first_and_last, "filed").select(inline(comparisons))
    initial_value_total = F.sum("tickets").over(Window.partitionBy("field", "filed_as"))
    return (
        pairs.groupBy(pairs.columns)
        .agg(count("*").alias("tickets"))
        .withColumn("share_pct", measures.percent("tickets", initial_value_total))
        .where(~col("filed_as").eqNullSafe(col("corrected_to")))
    )


def _group_changes_by_ticket(feed: DataFrame, columns: Sequence[str]) -> OrderedGroups:
    """Group changes by ticket in change order, deduplicating redelivered changes."""
    changes = feed.select("ticket_id", *CHANGE_ORDER, *columns)
    return OrderedGroups.of(changes, ["ticket_id"], CHANGE_ORDER)


def _union_export_and_changes(
    tickets: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union feed and export. Exported rows have a null update id, time and type, and sort first."""
    events = feed.unionByName(tickets, allowMissingColumns=True)
    return events.select("ticket_id", *CHANGE_ORDER, "change_type", *columns)


def _existed_before() -> Column:
    """Return whether the ticket existed just before an event, based on the ``before`` row."""
    return col("before").isNotNull() & ~col("before.change_type").eqNullSafe(DELETE)
