"""Test data builders. All tickets, customers and messages are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desklens import schema
from desklens.sources.parquet import TABLE_SCHEMAS

# A Monday.
START = datetime(2024, 1, 8, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return a timestamp relative to :data:`START`, e.g. ``timestamp_at(hours=4, seconds=1)``."""
    return START + timedelta(**offset)


def make_ticket(ticket_id: str, **overrides: object) -> dict:
    """Build a valid open ticket and apply any field overrides."""
    defaults = {
        "ticket_id": ticket_id,
        "customer_id": "CUST-001",
        "issue_category": "Billing",
        "priority": "High",
        "status": "New",
        "creation_date": START,
        "resolution_date": None,
        "satisfaction_score": None,
        "description": "The invoice looks wrong.",
    }
    return defaults | overrides


def make_change(
    update_id: int,
    ticket_id: str,
    event_time: datetime,
    change_type: str = "update",
    **overrides: object,
) -> dict:
    """Build a change feed row, with no ingestion delay by default."""
    fields = (
        {"ticket_id": ticket_id} if change_type == "delete" else make_ticket(ticket_id)
    )
    header = {"update_id": update_id, "change_type": change_type}
    return (
        header
        | {"updated_at": event_time, "received_at": event_time}
        | fields
        | overrides
    )


def frame(
    spark: SparkSession,
    rows: Iterable[Mapping],
    table_schema: StructType = schema.TICKET,
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, table_schema), table_schema.toNullable()
    )


def write_parquet_file(
    path: Path, rows: Iterable[Mapping], table_schema: StructType = schema.TICKET
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_schema), path)
    return str(path)


def write_tables(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table round-robin across ``files`` Parquet files. Omitted tables are empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            write_parquet_file(
                folder / f"{name}.parquet" / f"part-{part}.parquet", rows, table_schema
            )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(rows: Iterable[Mapping], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema.toNullable()))
