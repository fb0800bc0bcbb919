"""DataFrames with measured size statistics, used to choose join strategies."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from desklens import settings
from desklens.sources.parquet import store
from desklens.sources.scratch import create_scratch_folder

_FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]
    joins: int = 1

    @property
    def fits_broadcast(self) -> bool:
        """Whether the total size of one copy per join is within the broadcast threshold."""
        return self.bytes * self.joins <= settings.broadcast_bytes(
            self.frame.sparkSession
        )

    def for_joins(self, num_joins: int) -> SizedFrame:
        """Return a copy whose broadcast threshold is shared across ``num_joins`` joins."""
        return replace(self, joins=num_joins)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a hint for the cheapest join strategy its size allows.

        Prefers a broadcast join, then a shuffle hash join if each partition fits in memory, which
        avoids sorting the other side. Otherwise Spark uses a sort-merge join and spills as needed.
        Partitions are evenly sized only if the join keys in this DataFrame are not skewed.
        """
        if self.fits_broadcast:
            return broadcast(self.frame)
        if self.bytes <= settings.hash_join_bytes(self.frame.sparkSession):
            return self.frame.hint("shuffle_hash")
        return self.frame

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> SizedFrame:
        """Apply a transformation and reuse the size statistics. It must not increase the size."""
        return replace(self, frame=transform(self.frame))

    def select(self, *columns: Column | str, **aliases: str) -> SizedFrame:
        """Select columns, renaming those passed as ``new_name="old_name"``."""
        aliased = [col(old).alias(new) for new, old in aliases.items()]
        return replace(self, frame=self.frame.select(*columns, *aliased))


def measure_size(frame: DataFrame) -> SizedFrame:
    """Measure the size of a DataFrame that is cheap to recompute, such as a table projection."""
    stats = frame.agg(*_size_metrics(frame)).first()
    return SizedFrame(frame, stats["rows"], stats["bytes"], {})


def materialize(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Write a DataFrame to shared scratch storage, measuring its size during the write.

    This truncates the lineage, and the result survives executor loss.
    ``metrics`` are additional aggregates to compute in the same pass.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = frame.observe(observation, *_size_metrics(frame), *metric_columns)
    stored_df = store(
        observed_df, f"{create_scratch_folder(frame.sparkSession, 'step')}/rows"
    )
    stats = observation.get
    return SizedFrame(
        stored_df,
        stats["rows"],
        stats["bytes"],
        {name: stats[name] for name in metrics},
    )


def _size_metrics(frame: DataFrame) -> list[Column]:
    field_sizes = (
        _estimate_column_bytes(col(field.name), field.dataType)
        for field in frame.schema
    )
    row_bytes = lit(sum(field_sizes, _FIELD_BYTES))
    return [count("*").alias("rows"), zeroifnull(F.sum(row_bytes)).alias("bytes")]


def _estimate_column_bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_column_bytes(column[field.name], field.dataType)
            for field in data_type
        )
        return sum(field_sizes, 2 * _FIELD_BYTES)
    if isinstance(data_type, ArrayType):
        header_bytes = lit(2 * _FIELD_BYTES).cast("long")
        array_bytes = aggregate(
            column,
            header_bytes,
            lambda acc, x: acc + _estimate_column_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, lit(_FIELD_BYTES))
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(column)) + _FIELD_BYTES
    return _FIELD_BYTES
