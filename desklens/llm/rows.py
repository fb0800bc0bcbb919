"""Helpers for passing input rows through an operator, regardless of their schema or ids.

Input columns are packed into a single ``row`` struct to avoid name collisions with an operator's
intermediate columns. Spark's column pruning still skips unused fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from desklens.operators.joins import lookup_join
from desklens.operators.ordered import OrderedGroups, row_number
from desklens.sources.sized import SizedFrame, materialize

ROW_KEY_COLUMNS = ["id", "twin"]

_RANDOM_BITS = 52


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def text_column(name: str) -> Column:
    """Cast a column to string, even if it contains only untyped nulls."""
    return column(name).cast("string")


def pack_rows(frame: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_columns`` alongside it."""
    return frame.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in extra_columns.items())
    )


def unpack_rows(packed: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Expand the ``row`` struct and append result columns, replacing fields of the same name."""
    results = {name: col(name) for name in names} | computed
    result_names = {name.lower() for name in results}
    passthrough = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    columns = {name: col("row")[name] for name in passthrough} | results
    return packed.select(*(value.alias(name) for name, value in columns.items()))


def pack_with_row_key(frame: DataFrame, id_column: str) -> DataFrame:
    """Apply :func:`pack_rows` and add a unique composite key of ``id`` and ``twin``.

    ``twin`` is a zero-based index among rows with the same id (including null), ordered by content
    hash. Only those rows are shuffled; if ids are unique, the cost is one pass over the ids.
    """
    packed = pack_rows(frame, id=column(id_column), twin=lit(0).cast("long"))
    duplicate_ids = materialize(packed.groupBy("id").count().where(col("count") > 1))
    if not duplicate_ids.rows:
        return packed
    with_counts = lookup_join(packed, duplicate_ids, ["id"], "left", row_counts="count")
    unique_rows = with_counts.where(col("count").isNull()).drop("count")
    duplicate_rows = with_counts.where(col("count").isNotNull()).select("row", "id")
    return unique_rows.unionByName(number_rows(duplicate_rows, ["id"], [], "twin"))


def number_rows(
    packed: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number per ``keys`` group, sorted by ``order_by``, then content hash.

    Large groups are distributed across tasks, even if all their rows are identical.
    """
    tiebreakers = {"content": content_hash(), "serial": monotonically_increasing_id()}
    materialized = materialize(packed.withColumns(tiebreakers))
    groups = OrderedGroups.of(
        materialized.select(*keys, *order_by, *tiebreakers),
        keys,
        [*order_by, *tiebreakers],
    )
    row_numbers = groups.with_columns(number=row_number()).rows
    row_indices = row_numbers.select("serial", (col("number") - 1).alias(name))
    return materialized.frame.join(row_indices, "serial").drop(*tiebreakers)


def materialize_extract(df: DataFrame) -> SizedFrame:
    """Rebalance and :func:`materialize` the narrow output of a full-text scan.

    Writing it directly would create one small file per input split, each of which must be
    committed, listed and reopened. The shuffle compacts the output into normal-sized files.
    """
    return materialize(df.hint("rebalance"))


def content_hash() -> Column:
    """Hash the entire packed row for deterministic tie-breaking."""
    return xxhash64(col("row").cast("string"))


def hash_to_uniform(*inputs: Column | str) -> Column:
    """Hash the inputs to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*inputs), 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS


def bounded_sample(data: DataFrame | SizedFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by a hash of ``key``.

    Rows are filtered before the shuffle, so no task receives much more than the sample size.
    """
    frame, count = (
        (data.frame, data.rows)
        if isinstance(data, SizedFrame)
        else (data, data.count())
    )
    sample_hash = hash_to_uniform(lit("sample"), key)
    candidates = frame.where(sample_hash < 2 * max_rows / max(count, 1))
    return candidates.distinct().orderBy(sample_hash, *frame.columns).limit(max_rows)
