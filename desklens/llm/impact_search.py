"""Exact top-k inner product search on an impact-ordered index (Anh and Moffat, 2006).

Vectors are quantised to integers, and each dimension is treated as a term. The index is sharded.
Within a shard, postings are grouped into *segments* by term and quantised impact, and sorted by
descending absolute impact. A search adds whole segments to the accumulators of a batch of queries,
largest impacts first. At each checkpoint it bounds the contribution of the remaining postings. A
query terminates early once those bounds leave only a few top-k candidates, which are then rescored
exactly. No result is approximate.

Queries are split into blocks and shards into groups (the ``lane`` column), and each block is
searched against each group once. A query's k-th best score so far in a group is the pruning
threshold for the next shard, so later shards terminate sooner and only each group's top ``k``
results need to be merged.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from desklens import settings
from desklens.llm.rows import column
from desklens.sources.sized import materialize

_IMPACT_LEVELS = 64
_MAX_SQUARED_NORM = 2.0**61  # keeps every inner product within 64 bits
_MAX_ACCUMULATORS = 1 << 21
_COMPONENTS_PER_BLOCK = 1 << 20
_SHARDS_PER_GROUP = 16
_RESCORING_COST = 8  # per component, relative to adding one posting to one accumulator
_EMPTY_RESULT = np.empty((0, 2), np.int64)


def quantize(
    vectors_df: DataFrame,
    scale: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``id`` and ``vector`` for valid rows, quantising each component x to floor(scale * x).

    Ids are integers. A row is dropped, and so excluded from search, if its id or vector is null,
    or if a component is null, not finite, or so large that scores could overflow 64 bits.
    """
    scaled = transform(column(vector_column).cast("array<double>"), lambda x: x * scale)
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return (
        vectors_df.select(
            column(id_column).cast("long").alias("id"), scaled.alias("vector")
        )
        .where(col("id").isNotNull() & (squared_norm_bound < _MAX_SQUARED_NORM))
        .withColumn("vector", transform("vector", lambda x: floor(x)))
    )


def build_index(
    quantized_df: DataFrame, *, shard_components: int = _COMPONENTS_PER_BLOCK
) -> DataFrame:
    """Index the output of :func:`quantize` without a shuffle. The result can be saved as a table.

    Each row holds one serialised ``shard`` of about ``shard_components`` vector components.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors in _iter_matrix_chunks(batch, shard_components):
                yield pa.record_batch(
                    {"shard": [IndexShard.of(ids, vectors).to_bytes()]}
                )

    return quantized_df.mapInArrow(build_shards, "shard binary")


def search(
    index_df: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    block_components: int = _COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors for each quantised query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Ranks start at 1, and
    ties go to the smaller id. ``exclude_own`` skips vectors with the query's id. Shorter vectors
    are zero-padded. Duplicate vectors each take a rank, duplicate queries are deduplicated, and
    distinct queries that share an id are ranked separately. The index is read twice, so persist it
    first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index_df.sparkSession
    queries = materialize(
        queries.distinct(), components=zeroifnull(F.sum(size("vector") + 1))
    )
    num_shard_groups = index_df.count() // _SHARDS_PER_GROUP + 1
    num_blocks = max(
        math.ceil(queries.metrics["components"] / block_components),
        math.ceil(spark.sparkContext.defaultParallelism / num_shard_groups),
    )

    def search_cell(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        shard_group = (
            IndexShard.from_bytes(shard.as_py()) for shard in shards["shard"]
        )
        top_hits = search_shard_group(shard_group, query_block, k, exclude_own)
        query_indices = np.repeat(
            np.arange(len(query_block)), [len(hits) for hits in top_hits]
        )
        all_hits = np.concatenate([_EMPTY_RESULT, *top_hits])
        columns = [
            query_block["id"].take(query_indices),
            query_block["key"].take(query_indices),
            *all_hits.T,
        ]
        return pa.table(columns, names=["query_id", "key", "vec_id", "score"])

    keyed_queries_df = queries.frame.withColumn("key", xxhash64("id", "vector"))
    # Grid cells are small but compute-heavy, so fix the partition count to prevent coalescing.
    num_partitions = min(
        8 * num_shard_groups * num_blocks, settings.shuffle_splits(spark)
    )
    grouped_shards = _group_by_grid_cell(
        index_df,
        pmod(xxhash64("shard"), lit(num_shard_groups)),
        _explode_range(num_blocks),
        num_partitions,
    )
    grouped_queries = _group_by_grid_cell(
        keyed_queries_df,
        _explode_range(num_shard_groups),
        pmod("key", lit(num_blocks)),
        num_partitions,
    )
    candidates_df = grouped_shards.cogroup(grouped_queries).applyInArrow(
        search_cell, "query_id long, key long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _group_by_grid_cell(
    df: DataFrame, shard_group_id: Column, block_id: Column, num_partitions: int
) -> GroupedData:
    """Repartition and group rows by grid cell, which is a (shard group, query block) pair."""
    assigned_df = df.withColumn("lane", shard_group_id).withColumn("block", block_id)
    return assigned_df.repartition(num_partitions, "lane", "block").groupBy(
        "lane", "block"
    )


def search_shard_group(
    shards: Iterable[IndexShard], query_block: pa.Table, k: int, exclude_own: bool
) -> list[np.ndarray]:
    """Return each query's top ``k`` hits across the shards, as (vector id, score) rows."""
    top_hits = [_EMPTY_RESULT] * len(query_block)
    thresholds = np.full(len(query_block), -np.inf)
    for shard in shards:
        batch_size = max(1, _MAX_ACCUMULATORS // max(shard.vectors.shape))
        for batch_start in range(0, len(query_block), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            query_vectors = _to_padded_matrix(
                query_block["vector"][batch].combine_chunks(), shard.vectors.shape[1]
            )
            excluded_ids = query_block["id"][batch].to_numpy() if exclude_own else None
            for offset, ids, scores in shard.top_k(
                query_vectors, k, excluded_ids, thresholds[batch]
            ):
                query_idx = batch_start + offset
                candidates = np.concatenate(
                    [top_hits[query_idx], np.column_stack([ids, scores])]
                )
                top_hits[query_idx] = candidates[
                    np.lexsort((candidates[:, 0], -candidates[:, 1]))[:k]
                ]
                if len(candidates) >= k:
                    thresholds[query_idx] = top_hits[query_idx][-1, 1]
    return top_hits


@dataclass(frozen=True)
class IndexShard:
    """A shard of vectors sorted by id, with posting segments sorted by descending absolute impact.

    For segment ``s``, the vectors at ``postings[borders[s]:borders[s + 1]]`` have approximately the
    value ``impacts[s]`` in dimension ``terms[s]``. Impacts are rounded towards zero.
    """

    ids: np.ndarray
    vectors: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    borders: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> IndexShard:
        """Build a shard from the rows of an integer matrix."""
        id_order = np.argsort(ids, kind="stable")
        ids, vectors = ids[id_order], vectors[id_order]
        max_abs = int(np.abs(vectors).max(initial=0))
        step = max_abs // _IMPACT_LEVELS + 1
        rounded = vectors - np.fmod(vectors, step)
        postings, terms = np.nonzero(rounded)
        impacts = rounded[postings, terms]
        order = np.lexsort((impacts, terms, -np.abs(impacts)))
        postings = postings[order]
        terms = terms[order]
        impacts = impacts[order]
        segment_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(impacts, prepend=0)
        )
        return cls(
            ids,
            vectors.astype(np.min_scalar_type(-max_abs - 1)),
            terms[segment_starts],
            impacts[segment_starts],
            np.append(segment_starts, len(postings)),
            postings.astype(np.min_scalar_type(len(ids))),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> IndexShard:
        """Deserialise a shard written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialise the shard as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def top_k(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        to_beat: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index with the ids and exact scores of its top ``k`` vectors.

        Vectors whose score upper bound is below the query's ``to_beat`` threshold are pruned.
        """
        for query_idx, candidates, _ in self.possible_members(
            queries, k, excluded_ids, to_beat
        ):
            scores = self.vectors[candidates].astype(np.int64) @ queries[query_idx]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            yield query_idx, self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        to_beat: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, its top-k candidate rows and the number of postings read."""
        query_norms = np.linalg.norm(queries, axis=1)
        to_beat = np.full(len(queries), to_beat)
        score_dtype = np.min_scalar_type(
            -math.ceil((query_norms.max() + 1) * (self._longest + 1)) - 1
        )

        active, next_segment = np.arange(len(queries)), 0
        partial_scores = np.zeros((len(self.ids), len(queries)), score_dtype)
        for checkpoint, residual_norms in self._pauses.items():
            weights = np.ascontiguousarray(queries[active].T, score_dtype)
            for term, impact, rows in self._segments[next_segment:checkpoint]:
                partial_scores[rows] += impact * weights[term]
            next_segment = checkpoint
            postings_read = self.borders[checkpoint]

            allowed_mask = (
                None
                if excluded_ids is None
                else self.ids[:, None] != excluded_ids[active]
            )
            candidate_mask = _top_k_candidate_mask(
                partial_scores,
                residual_norms,
                query_norms[active],
                k,
                allowed_mask,
                to_beat[active],
            )
            rescoring_cost = (
                np.count_nonzero(candidate_mask, axis=0)
                * self.vectors.shape[1]
                * _RESCORING_COST
            )
            finished = (rescoring_cost <= len(self.postings) - postings_read) | (
                postings_read == len(self.postings)
            )
            for query_idx, is_candidate in zip(
                active[finished], candidate_mask.T[finished]
            ):
                yield query_idx, np.flatnonzero(is_candidate), postings_read
            active = active[~finished]
            partial_scores = partial_scores.compress(~finished, axis=1)
            if not len(active):
                return

    @cached_property
    def _longest(self) -> float:
        return np.linalg.norm(self.vectors, axis=1).max()

    @cached_property
    def _segments(self) -> list[tuple[int, int, np.ndarray]]:
        """The (term, impact, postings) tuple for each segment."""
        postings = np.split(self.postings.astype(np.intp), self.borders[1:-1])
        return list(zip(self.terms.tolist(), self.impacts.tolist(), postings))

    @cached_property
    def _pauses(self) -> dict[int, np.ndarray]:
        """Early termination checkpoints, placed where the remaining postings have halved.

        Maps the index of the next unread segment to the residual norm of every vector.
        """
        posting_offsets = len(self.postings) - (len(self.postings) >> np.arange(1, 4))
        residuals = self.vectors.astype(np.int64)
        next_segment = 0
        checkpoints = {}
        for checkpoint in sorted(
            {*self.borders.searchsorted(posting_offsets), len(self.terms)}
        ):
            for term, impact, rows in self._segments[next_segment:checkpoint]:
                residuals[rows, term] -= impact
            next_segment, checkpoints[checkpoint] = checkpoint, np.linalg.norm(
                residuals, axis=1
            )
        return checkpoints


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    residual_norms: np.ndarray,
    query_norms: np.ndarray,
    k: int,
    allowed_mask: np.ndarray | None,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Return a mask of vectors (rows) that can still be in the top ``k`` of each query (column).

    By the Cauchy-Schwarz inequality, a final score differs from its partial score by at most the
    vector's residual norm times the query norm. A vector is pruned if its upper bound is below the
    ``to_beat`` threshold, or below the lower bounds of ``k`` other vectors. Those lower bounds are
    taken from ``k`` disjoint groups to avoid a full sort.
    """
    float_dtype = np.float32 if partial_scores.itemsize <= 2 else np.float64
    tolerance = 4 * np.finfo(float_dtype).eps * np.iinfo(partial_scores.dtype).max
    bounds = np.outer(
        residual_norms.astype(float_dtype),
        (query_norms * (1 + 1e-6)).astype(float_dtype),
    )
    thresholds = to_beat.astype(float_dtype)
    num_groups = min(len(partial_scores), 8 * k)
    if num_groups >= k:
        lower_bounds = partial_scores - bounds
        if allowed_mask is not None:
            lower_bounds[~allowed_mask] = -np.inf
        grouped = lower_bounds[
            : len(partial_scores) // num_groups * num_groups
        ].reshape(-1, num_groups, len(query_norms))
        thresholds = np.maximum(thresholds, np.sort(grouped.max(axis=0), axis=0)[-k])
    bounds += partial_scores
    candidate_mask = bounds >= thresholds - float_dtype(tolerance)
    return candidate_mask if allowed_mask is None else candidate_mask & allowed_mask


def _iter_matrix_chunks(
    batch: pa.RecordBatch, max_components: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (ids, vectors) in evenly sized chunks of up to about ``max_components`` components."""
    width = max(pc.max(pc.list_value_length(batch["vector"])).as_py() or 0, 1)
    num_chunks = math.ceil(len(batch) * width / max_components)
    rows_per_chunk = math.ceil(len(batch) / num_chunks) if num_chunks else 1
    for start in range(0, len(batch), rows_per_chunk):
        chunk = batch.slice(start, rows_per_chunk)
        yield chunk["id"].to_numpy(), _to_padded_matrix(chunk["vector"], width)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width``."""
    truncated = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(truncated), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        truncated.flatten()
    )
    return matrix
