"""Read, write and validate Parquet tables with explicit schemas."""

from functools import reduce
from itertools import permutations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from desklens import schema
from desklens.sources import files

TABLE_SCHEMAS = {
    "support_tickets": schema.TICKET,
    "ticket_updates": schema.TICKET_UPDATE,
    "ticket_inbox": schema.INBOX_MESSAGE,
    "ticket_links": schema.TICKET_LINK,
    "customer_accounts": schema.CUSTOMER_ACCOUNT,
    "sla_policies": schema.SLA_POLICY,
    "priority_selections": schema.PRIORITY_SELECTION,
}

# Two sentinel SQL expressions per column type, both far outside the range of real data.
_SENTINEL_DEFAULTS = {
    "string": ("'\U0010fffe'", "'\U0010ffff'"),
    "int": ("2147483646", "2147483647"),
    "bigint": ("9223372036854775806", "9223372036854775807"),
    "timestamp": ("timestamp'9999-12-30 00:00:00Z'", "timestamp'9999-12-31 00:00:00Z'"),
    "array<string>": ("array('\U0010fffe')", "array('\U0010ffff')"),
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 512 << 10


class TableError(ValueError):
    """Raised when a table is missing or incomplete, or has a schema mismatch or path conflict."""


def read_table(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read a table with an explicit schema. No file is opened until an action runs."""
    return spark.read.schema(declared).parquet(path)


def read_parallelized(spark: SparkSession, path: str) -> DataFrame:
    """Read a table so that compute-heavy work is distributed across all cores.

    A single file no larger than the default row group size would be processed by one task, so it is
    repartitioned first. Any other table keeps its input partitioning, avoiding a shuffle.
    """
    df = spark.read.parquet(path)
    if (
        not files.is_file(spark, path)
        or (size := files.file_bytes(spark, path)) > _ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(size // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions) if num_partitions > 1 else df


def empty_table(spark: SparkSession, declared: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(lit(None).cast(declared).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_stored_schema(
    spark: SparkSession, path: str, every_file: bool = True
) -> StructType:
    """Read a table's schema, treating timestamps stored without a time zone as UTC.

    If ``every_file`` is true, the executors read all file footers and merge their schemas, and
    conflicting column types raise :class:`TableError`. Otherwise, only one footer is read.
    """
    try:
        stored_schema = (
            spark.read.option("mergeSchema", every_file).parquet(path).schema
        )
    except (AnalysisException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            raise TableError(
                f"the files of {path} disagree on the type of a column"
            ) from error
        raise TableError(f"{path} is missing or cannot be read as Parquet") from error
    normalized_schema = StructType()
    for field in stored_schema:
        is_timestamp_ntz = field.dataType == TimestampNTZType()
        normalized_schema.add(
            field.name, TimestampType() if is_timestamp_ntz else field.dataType
        )
    return normalized_schema


def read_validated(
    spark: SparkSession, path: str, declared: StructType, exact: bool = False
) -> DataFrame:
    """Read the declared columns of a table after validating that every file contains them.

    If ``exact`` is true, extra columns in any file are rejected.
    """
    require_columns(read_stored_schema(spark, path), declared, path, exact)
    if not files.is_file(spark, path):
        _require_columns_in_every_file(spark, path, declared)
    return read_table(spark, path, declared)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read raw tickets with schema validation."""
    return read_validated(spark, path, schema.TICKET)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the ETL's processed tickets, failing if the table is missing or partially written."""
    if not files.exists(spark, f"{path}/{files.SUCCESS_MARKER}"):
        raise TableError(f"{path} holds no complete table of processed tickets")
    # All files come from a single write, so checking the schema of one is enough.
    require_columns(
        read_stored_schema(spark, path, every_file=False), schema.PROCESSED_TICKET, path
    )
    return read_table(spark, path, schema.PROCESSED_TICKET)


def read_stream(
    spark: SparkSession, path: str, declared: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the files that arrive in a directory, or the single file at ``path``."""
    if files.is_file(spark, path):
        # Spark's streaming file source only accepts directories and glob patterns.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(declared).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def table_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path`` and adds a ``_SUCCESS`` marker.

    Paths containing non-Spark files are rejected, so that a typo does not delete unrelated files.
    """
    if files.has_non_spark_files(rows.sparkSession, path):
        raise TableError(
            f"{path} holds files that are not part of a table, so it is not replaced"
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    return writer.format("parquet").mode("overwrite")


def write_table(rows: DataFrame, path: str) -> None:
    """Overwrite the table at ``path``."""
    table_writer(rows, path).save(path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def require_columns(
    actual: StructType, declared: StructType, table: str, exact: bool = False
) -> None:
    """Raise :class:`TableError` if a declared column is missing or has the wrong type.

    If ``exact`` is true, extra columns are also rejected.
    """
    actual_types = {field.name: field.dataType for field in actual}
    missing = [
        field for field in declared if actual_types.get(field.name) != field.dataType
    ]
    if missing:
        raise TableError(
            f"{table} lacks {', '.join(field.simpleString() for field in missing)}"
        )
    if exact and (
        extra_cols := [name for name in actual_types if name not in declared.names]
    ):
        raise TableError(
            f"{table} has columns that it should not: {', '.join(extra_cols)}"
        )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise :class:`TableError` if any path equals or is nested inside another."""
    for child, parent in permutations(
        [files.full_uri(spark, path) for path in paths], 2
    ):
        if f"{child}/".startswith(f"{parent.rstrip('/')}/"):
            raise TableError(
                f"{child} and {parent} overlap, so one would overwrite the other"
            )


def _require_columns_in_every_file(
    spark: SparkSession, path: str, declared: StructType
) -> None:
    """Raise :class:`TableError` if a non-empty file is missing a column, which would read as null.

    Spark fills a missing column with its default value, so a column is missing if the same row
    returns each of two different sentinel defaults. The sentinels are far outside the real data
    range, so filtering on them skips valid files using their footer statistics.
    """

    def find_sentinel_rows(sentinel_idx: int, field: StructField) -> DataFrame:
        value = _SENTINEL_DEFAULTS[field.dataType.simpleString()][sentinel_idx]
        read_schema = StructType().add(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": value}
        )
        df = read_table(spark, path, read_schema).where(col(field.name) == expr(value))
        column = lit(field.simpleString()).alias("column")
        return df.select("_metadata.file_path", "_metadata.row_index", column)

    def find_candidates(sentinel_idx: int) -> DataFrame:
        return reduce(
            DataFrame.union,
            (find_sentinel_rows(sentinel_idx, field) for field in declared),
        )

    candidates = find_candidates(0)
    if candidates.count() and (
        missing := candidates.intersect(find_candidates(1)).first()
    ):
        raise TableError(f"{missing.file_path} lacks {missing.column}")
