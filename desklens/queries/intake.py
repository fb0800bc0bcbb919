"""Ticket ingestion, validation and cleaning ahead of the ETL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from desklens import schema
from desklens.operators.quality import profile_columns
from desklens.plans import intake
from desklens.queries.inputs import (
    TICKETS,
    ascii_upper_sql,
    read_raw_tickets,
    table_path,
)
from desklens.sources.scratch import create_scratch_folder


def inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid inbox messages as raw tickets, quarantine the rest, and return the results.

    Returns one row per message, deduplicating redeliveries. ``verdict`` is ``malformed`` (not a
    single JSON object), ``no_ticket_id``, ``bad_value`` (field type mismatch) or ``ok``. Ticket
    columns are populated only for ``ok`` messages.
    """
    output_dir = create_scratch_folder(spark, "inbox")
    inbox_path = table_path(data_dir, "ticket_inbox")
    return intake.ingest_inbox(
        spark, inbox_path, f"{output_dir}/raw", f"{output_dir}/quarantine"
    )


def _decoded_sql(name: str) -> str:
    value_expr = f"(doc ->> '{name}')"
    data_type = schema.TICKET[name].dataType.simpleString()
    if data_type == "int":
        return f"case when json_type(doc, '{name}') like '%BIGINT' then try_cast({value_expr} as int) end"
    if data_type == "timestamp":
        pattern = (
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
        )
        value_expr = f"if(regexp_full_match({value_expr}, '{pattern}'), try_cast({value_expr} as timestamptz), null)"
    return f"case when json_type(doc, '{name}') = 'VARCHAR' then {value_expr} end"


_FIELDS = schema.TICKET.names
_TYPE_MISMATCH_SQL = " or ".join(
    f"json_type(doc, '{name}') <> 'NULL' and {name} is null" for name in _FIELDS
)

INBOX_VERDICTS_SQL = f"""
with documents as (
    select distinct message_id, case when json_valid(payload) then payload end as doc
    from ticket_inbox
),
decoded as (
    select *, {", ".join(f"{_decoded_sql(name)} as {name}" for name in _FIELDS)} from documents
)
select message_id,
    case when json_type(doc) is distinct from 'OBJECT' then 'malformed'
        when (doc ->> 'ticket_id') is null then 'no_ticket_id'
        when {_TYPE_MISMATCH_SQL} then 'bad_value' else 'ok' end as verdict,
    {", ".join(f"if(verdict = 'ok', {name}, null) as {name}" for name in _FIELDS)}
from decoded"""


def ticket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined tickets separately, and return the rule violations.

    Returns one row per distinct ticket and violated rule, with the ticket's occurrence count in
    ``copies``. Applies :func:`desklens.operators.quality.ticket_rules` plus the ``repeated``
    duplicate check.
    """
    output_dir = create_scratch_folder(spark, "validation")
    export_path = table_path(data_dir, TICKETS)
    return intake.validate_tickets(
        spark, export_path, f"{output_dir}/valid", f"{output_dir}/quarantine"
    )


RULE_VIOLATIONS_SQL = """
with counted as (select *, count(*) as copies from support_tickets group by all),
checked as (
    select ticket_id, unnest([
        if(copies > 1, 'repeated', null),
        if(coalesce(customer_id, '') = '', 'no_customer', null),
        if(creation_date is null, 'no_creation_date', null),
        if(priority in ('Low', 'Medium', 'High', 'Critical'), null, 'unknown_priority'),
        if(status in ('New', 'In Progress', 'Escalated', 'Resolved', 'Closed'), null,
            'unknown_status'),
        if(resolution_date < creation_date, 'resolved_before_created', null),
        if(status in ('Resolved', 'Closed') and resolution_date is null,
            'finished_without_date', null),
        if(status in ('New', 'In Progress', 'Escalated') and resolution_date is not null,
            'open_with_date', null),
        if(satisfaction_score not between 1 and 5, 'score_out_of_range', null)
    ]) as rule, copies
    from counted
)
select * from checked where rule is not null"""


def ticket_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated tickets with normalized IDs and labels, and return the stored rows.

    Trims spaces and normalizes ASCII case so that formatting variants do not split a customer or
    exclude a ticket from its SLA. Empty labels and scores outside 1 to 5 become null.
    """
    export_path = table_path(data_dir, TICKETS)
    return intake.write_clean_tickets(
        spark, export_path, create_scratch_folder(spark, "clean")
    )


def _normalize_label_sql(column: str, canonical_labels: Sequence[str]) -> str:
    cases = " ".join(
        f"when '{label.upper()}' then '{label}'" for label in canonical_labels
    )
    trimmed = f"nullif(trim({column}, ' '), '')"
    return f"case {ascii_upper_sql(trimmed)} {cases} else {trimmed} end as {column}"


CLEAN_TICKETS_SQL = f"""
select distinct * replace (
    {ascii_upper_sql("nullif(trim(customer_id, ' '), '')")} as customer_id,
    {_normalize_label_sql("issue_category", schema.CATEGORIES)},
    {_normalize_label_sql("priority", schema.PRIORITIES)},
    {_normalize_label_sql("status", schema.STATUSES)},
    if(satisfaction_score between 1 and 5, satisfaction_score, null) as satisfaction_score
) from support_tickets"""


def ticket_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: null, empty and distinct counts, and maximum string length.

    All counts are exact. Compare profiles across exports to detect upstream changes.
    """
    return profile_columns(read_raw_tickets(spark, data_dir))


def _profile_sql(name: str) -> str:
    is_string = schema.TICKET[name].dataType.simpleString() == "string"
    return f"""
    select '{name}' as column_name, count(*) as total_rows, count(*) - count({name}) as null_rows,
        count(distinct {name}) as distinct_values,
        if({is_string}, count(*) filter ({name}::varchar = ''), null) as empty_rows,
        if({is_string}, max(length({name}::varchar)), null)::int as max_length
    from support_tickets"""


COLUMN_PROFILE_SQL = " union all ".join(map(_profile_sql, _FIELDS))
