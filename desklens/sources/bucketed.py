"""Parquet tables bucketed by key to avoid a shuffle when joining on that key.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table to write it or plan its scan. Dropping an external table leaves its files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from desklens.sources.files import full_uri
from desklens.sources.parquet import table_writer


def write_bucketed(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> None:
    """Overwrite the table at ``path``, writing one file per bucket."""
    # Spark skips this shuffle if an upstream shuffle already produced the same partitioning.
    writer = table_writer(rows.repartition(buckets, *keys), path).bucketBy(
        buckets, *keys
    )
    with _table_name(rows.sparkSession) as name:
        writer.saveAsTable(name, path=full_uri(rows.sparkSession, path))


def read_bucketed(
    spark: SparkSession,
    path: str,
    declared: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` with the same keys and bucket count."""
    with _table_name(spark) as name:
        spark.sql(
            f"create table {name} ({declared.toNullable().toDDL()}) using parquet"
            f" clustered by ({', '.join(keys)}) into {buckets} buckets location :folder",
            args={"folder": full_uri(spark, path)},
        )
        return spark.table(name)


@contextmanager
def _table_name(spark: SparkSession) -> Iterator[str]:
    name = f"desklens_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
