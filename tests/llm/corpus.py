"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = ("ba", "ko", "ri", "mu", "te", "zo")

# Column names that collide with the operators' temporary columns or require escaping.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "twin",
    "count",
    "key",
    "digest",
    "words",
    "_salt",
    "a.b",
    "`quoted`",
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def add_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add conflicting columns set to their own names, and a map column, which Spark cannot hash."""
    extra_columns = [
        lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names]
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows
    for row in rows:
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        assert row["tags"] == {"k": 1}


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate text from random words of one to four syllables."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
