"""A merge-on-read Parquet table that supports upserts and deletes.

Plain Parquet cannot update rows in place, and rewriting a large table for each batch of changes
is too slow. Instead, each batch is committed as a new segment, a directory of just the changed
rows, and readers take each key's row from its latest commit. Concurrent writers are not supported.

After each write, the active segments are recorded in a journal. A segment is visible only from
then on, so an interrupted write leaves the table unchanged, and superseded segments add no
per-batch overhead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from desklens.schema import columns
from desklens.sources import files
from desklens.sources.bucketed import read_bucketed, write_bucketed
from desklens.sources.journal import Journal
from desklens.sources.parquet import empty_table, write_table
from desklens.sources.sized import SizedFrame, measure_size

_METADATA_FIELDS = columns(_removed=BooleanType(), _commit=LongType())


class _Segment(NamedTuple):
    """A directory holding the net changes of commits ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}"


class _Layout(NamedTuple):
    """The active segments, oldest (base) first, and the base's bucket count (0 if unbucketed)."""

    folders: list[_Segment]
    buckets: int

    @property
    def commits(self) -> int:
        return self.folders[-1].last + 1 if self.folders else 0


class KeyedTable:
    """A persistent table with ``keys`` as its unique key. Commits are numbered from 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._merge_every = merge_every
        self._layouts = Journal(spark, f"{path}/_layouts")

    @property
    def commits(self) -> int:
        """The number of commits so far, which is also the next commit number."""
        return self._layout().commits

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_table(self._spark, self._schema)

    def read(self) -> DataFrame:
        """Read the current rows without aggregating the base segment, usually the largest."""
        segments = self._layout().folders
        df = self._scan(segments[:1])
        if len(segments) > 1:
            changes = self._scan(segments[1:])
            changed_keys = measure_size(changes.select(self._keys))
            if len(segments) > 2:
                changes = self._latest(changes)
            df = self._join(df, changed_keys, "left_anti").unionByName(changes)
        return self._present(df)

    def read_matching(self, keys_df: DataFrame, min_commit: int = 0) -> DataFrame:
        """Read the current rows that match ``keys_df``.

        ``keys_df`` holds some or all key columns and should be cheap to compute. Rows last written
        before ``min_commit`` may be skipped to reduce I/O.
        """
        segments = [
            segment for segment in self._layout().folders if segment.last >= min_commit
        ]
        if not segments:
            return self.empty()
        lookup_keys = measure_size(keys_df).view(DataFrame.distinct)
        df = self._join(self._scan(segments), lookup_keys, "left_semi")
        return self._present(self._latest(df) if len(segments) > 1 else df)

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows inserted or updated by a single :meth:`load` or :meth:`upsert`."""
        return self._present(self._scan([_Segment(commit, commit)]))

    def load(self, df: DataFrame, buckets: int = 0) -> None:
        """Write the initial commit. Set ``buckets`` so that later reads avoid shuffling it."""
        self._write(self._marked(df, 0), _Segment(0, 0), _Layout([], buckets))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` in one commit. Use this when most rows change."""
        layout = self._layout()
        self._write(
            self._marked(df, layout.commits), _Segment(0, layout.commits), layout
        )

    def upsert(self, df: DataFrame, remove: Column | bool = False) -> None:
        """Upsert ``df`` (at most one row per key), deleting keys whose row matches ``remove``."""
        layout = self._layout()
        commit = layout.commits
        self._write(self._marked(df, commit, remove), _Segment(commit, commit), layout)
        self._merge_small_folders()

    def accumulate(
        self, df: DataFrame, *agg_exprs: Column, remove: Column | bool = False
    ) -> None:
        """Merge ``df`` into the stored rows by key, combining values with ``agg_exprs``.

        This aggregates the whole table, so it suits tables that are keyed by time or by label.
        ``df`` must be pre-aggregated to a few rows per key.
        """
        stored = self._scan(self._layout().folders)
        latest_commit = F.max("_commit").over(Window.partitionBy(self._keys))
        is_new = col("_commit").isNull()
        aggregated = (
            stored.unionByName(df, allowMissingColumns=True)
            .withColumn(
                "_current", (col("_commit") == latest_commit) & ~col("_removed")
            )
            .where(is_new | col("_current"))
            .groupBy(self._keys)
            .agg(bool_or(is_new).alias("_touched"), *agg_exprs)
        )
        self.upsert(aggregated.where("_touched"), remove)

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace stored rows ``old_df`` with ``new_df`` in one commit, writing only the diff."""
        key = struct(*self._keys).alias("key")
        row = struct(*self._schema.names)
        before = old_df.select(key, row.alias("old"))
        after = new_df.select(key, row.alias("new"))
        changes = (
            before.join(after, "key", "full")
            .where(~col("old").eqNullSafe(col("new")))
            .select(
                coalesce("new", "old").alias("row"), col("new").isNull().alias("gone")
            )
        )
        self.upsert(changes.select("row.*", "gone"), remove=col("gone"))

    def compact(self) -> list[str]:
        """Compact the table into a single segment and return :meth:`obsolete_folders`."""
        if len(segments := self._layout().folders) > 1:
            self._merge(segments)
        return self.obsolete_folders()

    def obsolete_folders(self) -> list[str]:
        """List the paths of superseded segments, which are retained for in-flight readers."""
        active_names = {segment.name for segment in self._layout().folders}
        all_names = files.list_names(self._spark, self._path, "[0-9]*-[0-9]*")
        return sorted(
            f"{self._path}/{name}" for name in all_names if name not in active_names
        )

    def _marked(
        self, df: DataFrame, commit: int, remove: Column | bool = False
    ) -> DataFrame:
        metadata_cols = lit(remove).alias("_removed"), lit(commit).cast("long").alias(
            "_commit"
        )
        return df.select(*self._schema.names, *metadata_cols)

    def _merge_small_folders(self) -> None:
        """Compact recent segments to keep the segment count logarithmic in the commit count.

        The base segment, often a bulk load, is excluded.
        """
        recent_segments = self._layout().folders[1:][-self._merge_every :]
        spans = {segment.last - segment.first for segment in recent_segments}
        if len(recent_segments) == self._merge_every and len(spans) == 1:
            self._merge(recent_segments)
            self._merge_small_folders()

    def _merge(self, segments: Sequence[_Segment]) -> None:
        merged_segment = segments[0]._replace(last=segments[-1].last)
        df = self._latest(self._scan(segments))
        if not merged_segment.first:
            df = df.where(~col("_removed"))
        self._write(df, merged_segment, self._layout())

    def _layout(self) -> _Layout:
        segments, buckets = self._layouts.latest() or ([], 0)
        return _Layout([_Segment(*segment) for segment in segments], buckets)

    def _locate(self, segment: _Segment) -> str:
        return f"{self._path}/{segment.name}"

    def _write(self, df: DataFrame, segment: _Segment, layout: _Layout) -> None:
        """Write a segment and record it in the journal, replacing the segments it supersedes."""
        if layout.buckets and not segment.first:
            write_bucketed(df, self._locate(segment), self._keys, layout.buckets)
        else:
            write_table(df, self._locate(segment))
        older_segments = [
            other for other in layout.folders if other.last < segment.first
        ]
        self._layouts.append(layout._replace(folders=[*older_segments, segment]))

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType(self._schema.fields + _METADATA_FIELDS)
        if not segments:
            return empty_table(self._spark, schema)
        if not segments[0].first and (buckets := self._layout().buckets):
            base = read_bucketed(
                self._spark, self._locate(segments[0]), schema, self._keys, buckets
            )
            return base.unionByName(self._scan(segments[1:]))
        return self._spark.read.schema(schema).parquet(*map(self._locate, segments))

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in self._keys)
        return df.groupBy(self._keys).agg(
            *(max_by(c, "_commit").alias(c) for c in value_cols)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.where(~col("_removed")).select(self._schema.names)

    def _join(self, df: DataFrame, lookup_keys: SizedFrame, how: str) -> DataFrame:
        def build_condition(key: str) -> Column:
            left, right = col(key), col(f"_other_{key}")
            return (
                left.eqNullSafe(right) if self._schema[key].nullable else left == right
            )

        join_keys = lookup_keys.frame.columns
        right_df = lookup_keys.join_side().toDF(*(f"_other_{key}" for key in join_keys))
        return df.join(right_df, [build_condition(key) for key in join_keys], how)
