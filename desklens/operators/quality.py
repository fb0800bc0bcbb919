"""Validation, cleaning and profiling of raw tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from desklens import schema, settings
from desklens.functions import text
from desklens.operators.joins import lookup_join
from desklens.sources.sized import materialize

REPEATED = "repeated"

_COPIES_PER_TASK = 100_000


def ticket_rules() -> dict[str, Column]:
    """Return the ticket validation rules as a mapping from name to violation condition."""
    priority = col("priority")
    status = col("status")
    score = col("satisfaction_score")
    created_at = col("creation_date")
    resolved_at = col("resolution_date")
    return {
        "no_customer": coalesce("customer_id", lit("")) == "",
        "no_creation_date": created_at.isNull(),
        "unknown_priority": priority.isNull() | ~priority.isin(*schema.PRIORITIES),
        "unknown_status": status.isNull() | ~status.isin(*schema.STATUSES),
        "resolved_before_created": resolved_at < created_at,
        "finished_without_date": status.isin(*schema.FINISHED_STATUSES)
        & resolved_at.isNull(),
        "open_with_date": status.isin(*schema.OPEN_STATUSES) & resolved_at.isNotNull(),
        "score_out_of_range": ~score.between(schema.MIN_SCORE, schema.MAX_SCORE),
    }


def broken_rules(**extra_rules: Column) -> Column:
    """Return the names of the ``extra_rules`` and :func:`ticket_rules` that a ticket violates."""
    rules = extra_rules | ticket_rules()
    return array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )


def get_valid_tickets(tickets: DataFrame) -> DataFrame:
    """Return the tickets that pass validation, deduplicated."""
    return tickets.where(~_is_invalid()).distinct()


def get_quarantined_rows(tickets: DataFrame, valid: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`get_valid_tickets`, with ``copies`` and ``broken_rules``.

    Duplicates are counted by id alone, so text columns are only shuffled when there are too many
    duplicate ids to broadcast.
    """
    copies = col("copies")
    id_counts = tickets.groupBy("ticket_id").agg(count("*").alias("copies"))
    duplicate_ids = materialize(
        id_counts.where(copies > 1), most=zeroifnull(F.max(copies))
    )
    invalid = lookup_join(
        tickets.where(_is_invalid()),
        duplicate_ids,
        ["ticket_id"],
        "left",
        row_counts="copies",
    ).fillna({"copies": 1})

    def get_duplicates(condition: Column) -> DataFrame:
        return valid.join(
            duplicate_ids.view(lambda ids: ids.where(condition)).join_side(),
            "ticket_id",
        )

    rejected = invalid.unionByName(
        _replicate_rows(get_duplicates(copies <= _COPIES_PER_TASK), copies - 1)
    )
    if duplicate_ids.metrics["most"] > _COPIES_PER_TASK:
        hot_key_rows = get_duplicates(copies > _COPIES_PER_TASK)
        rejected = rejected.unionByName(
            _replicate_rows_distributed(hot_key_rows, copies - 1)
        )
    return rejected.withColumn("broken_rules", broken_rules(**{REPEATED: copies > 1}))


def rule_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per quarantined ticket and violated rule."""
    rule = explode("broken_rules").alias("rule")
    return quarantined.select("ticket_id", rule, "copies").distinct()


def _is_invalid() -> Column:
    # Unlike ``|``, ``greatest`` ignores rules that evaluate to null.
    return greatest(*ticket_rules().values())


def _replicate_rows(tickets: DataFrame, copies: Column) -> DataFrame:
    replicas = explode(array_repeat(lit(True), copies.cast("int")))
    return tickets.withColumn("_copy", replicas).drop("_copy")


def _replicate_rows_distributed(tickets: DataFrame, copies: Column) -> DataFrame:
    offsets = explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_TASK)))
    # Set the partition count explicitly, or Spark would coalesce based on the pre-explode size.
    num_partitions = settings.shuffle_partitions(tickets.sparkSession)
    chunks = tickets.withColumn("_start", offsets).repartition(
        num_partitions, "ticket_id", "_start"
    )
    return _replicate_rows(
        chunks, least(copies - col("_start"), lit(_COPIES_PER_TASK))
    ).drop("_start")


def clean_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate rows, normalize customer ids and labels, and set out-of-range scores to null."""
    score = col("satisfaction_score")
    return tickets.distinct().withColumns(
        {
            "customer_id": text.ascii_upper(text.trim_to_null("customer_id")),
            "issue_category": text.normalize_label(
                col("issue_category"), schema.CATEGORIES
            ),
            "priority": text.normalize_label(col("priority"), schema.PRIORITIES),
            "status": text.normalize_label(col("status"), schema.STATUSES),
            "satisfaction_score": when(
                score.between(schema.MIN_SCORE, schema.MAX_SCORE), score
            ),
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and exact distinct counts and maximum length in one scan.

    Supports string, timestamp and integer columns.
    """
    cells = array(
        *(_to_profile_value(index, field) for index, field in enumerate(df.schema))
    )
    value_counts = df.select(inline(cells)).groupBy("column", "text", "number").count()
    is_null = col("text").isNull() & col("number").isNull()
    stats = value_counts.groupBy("column").agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(is_null, col("count"))).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.sum(when(col("text") == "", col("count"))).alias("empty_rows"),
        F.max(length("text")).alias("max_length"),
    )
    columns = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "column", "column_name"
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return columns.join(stats, "column", "left").select(
        "column_name",
        *(
            zeroifnull(n).alias(n)
            for n in ("total_rows", "null_rows", "distinct_values")
        ),
        when(is_string, zeroifnull("empty_rows")).alias("empty_rows"),
        "max_length",
    )


def _to_profile_value(column_index: int, field: StructField) -> Column:
    """Wrap a value of any supported type in a common struct, so all columns share one shuffle."""
    as_text, as_number = lit(None), lit(None)
    if isinstance(field.dataType, StringType):
        as_text = col(field.name)
    elif isinstance(field.dataType, TimestampType):
        as_number = unix_micros(field.name)
    else:
        as_number = col(field.name)
    return struct(
        lit(column_index).alias("column"),
        as_text.cast("string").alias("text"),
        as_number.cast("long").alias("number"),
    )
