"""Resample sources to target weights using pivotal rounding (Deville and Tillé, 1998).

Sizes are word counts, split on ASCII whitespace; null text has size 0. The budget is allocated to
sources in proportion to their weights, capped at ``max_repeats`` times each source's size. Any
excess is redistributed to the other sources by weight.

A source's target implies a fractional number of copies of each document. Rounding these
independently would add sampling error to the total. Pivotal rounding instead randomly shifts mass
between two documents until one is rounded up or down, preserving their combined word count and each
one's expected number of copies. Each group leaves at most one document unresolved, which moves up
to the next level of a tree with one root per source. A source deviates from its target by less than
the size of the unresolved document at its root.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from desklens.llm.rows import (
    ROW_KEY_COLUMNS,
    pack_with_row_key,
    materialize_extract,
    text_column,
    unpack_rows,
)
from desklens.operators.joins import join_null_safe, lookup_join
from desklens.operators.ordered import OrderedGroups, row_number, running_sum
from desklens.sources.sized import SizedFrame, materialize

Weights = Mapping[str | None, float] | DataFrame

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class SourceMix:
    """The number of copies of each document in a weighted mix of sources.

    ``weights`` is a mapping, or a DataFrame with ``source`` and ``weight`` columns. Null is a valid
    source, and sources without a positive weight are excluded. The budget is ``budget_ratio`` times
    the total size of all documents. Documents with no words get their source's sampling rate,
    randomly rounded; sources with no words are excluded. Duplicate rows are rounded individually.

    The unresolved document at each root is also rounded randomly, unless ``closest`` is set.
    Rounding to nearest halves the maximum deviation from the target but biases that document.

    ``fan_in`` is the approximate number of documents per tree node. The mix is deterministic for
    the same rows, ``seed`` and ``fan_in``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget_ratio: float = 1.0,
        max_repeats: float = 4.0,
        closest: bool = False,
        seed: int = 0,
        fan_in: int = 1024,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> None:
        if budget_ratio < 0 or max_repeats <= 0 or fan_in < 2:
            raise ValueError("need budget_ratio >= 0, max_repeats > 0 and fan_in >= 2")
        if not isinstance(weights, DataFrame):
            weight_rows = [
                (source_name, float(weight)) for source_name, weight in weights.items()
            ]
            weights = docs.sparkSession.createDataFrame(
                weight_rows, "source string, weight double"
            )

        self._id_column = id_column
        source_name = col("row")[source].cast("string")
        self._rows = pack_with_row_key(docs, id_column).withColumn(
            "source", source_name
        )
        word_count = regexp_count(col("row")[text].cast("string"), lit(_WORD_PATTERN))
        size = zeroifnull(word_count).cast("long").alias("size")
        sizes = materialize_extract(
            self._rows.select(*ROW_KEY_COLUMNS, "source", size)
        ).frame
        self._targets = _targets(sizes, weights, budget_ratio, max_repeats)
        self._decided = _round_copies(sizes, self._targets, seed, fan_in, closest)

    def plan(self) -> DataFrame:
        """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        plan_columns = ["source", "size", "source_size", "target", "copies"]
        return self._decided.select(col("id").alias(self._id_column), *plan_columns)

    def documents(self, copy_column: str | None = None) -> DataFrame:
        """Return one row per document copy, with a zero-based index in ``copy_column`` if given."""
        # Most documents get their source's rounded sampling rate, so only join the exceptions.
        default_copies = F.round(_sampling_rate()).cast("long")
        overrides = self._decided.where(col("copies") != default_copies).select(
            *ROW_KEY_COLUMNS, "copies"
        )
        df = lookup_join(self._rows, self._targets, ["source"], row_counts="documents")
        df = join_null_safe(
            df, materialize(overrides).join_side(), ROW_KEY_COLUMNS, "left"
        )
        copies = coalesce("copies", default_copies)
        copy_indices = sequence(lit(0), copies - 1)
        df = df.where(copies > 0).withColumn("copy", explode(copy_indices))
        return unpack_rows(df, **({copy_column: col("copy")} if copy_column else {}))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code-point order with null last."""
    sources = docs.select(text_column(source).alias("source")).distinct()
    sources = materialize(sources.withColumn("unnamed", col("source").isNull()))
    ranked = OrderedGroups.of(sources, [], ["unnamed", "source"]).with_columns(
        rank=row_number()
    )
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.rows.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def _targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_repeats: float
) -> SizedFrame:
    """Compute the ``documents`` count, ``source_size`` and ``target`` for each ``source``."""
    size = col("source_size")
    weight = col("weight")
    capacity = col("room")
    totals = sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(weight).cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(totals, source_weights, ["source"], "left").withColumn(
            "room", when(weight.isNotNull(), size * float(max_repeats)).otherwise(0.0)
        ),
        spare_room=zeroifnull(F.sum(capacity) - F.sum(size) * budget_ratio),
    )

    # Sources that stay below their cap have the highest capacity-to-weight ratios. Each prefix in
    # that order gives a lower bound on words per unit weight; the correct prefix gives the maximum.
    weighted_sources = sources.view(
        lambda df: df.where(weight.isNotNull()).withColumn(
            "tightness", -capacity / weight
        )
    )
    running_totals = OrderedGroups.of(
        weighted_sources, [], ["tightness", "source"]
    ).with_columns(their_room=running_sum(capacity), their_weight=running_sum(weight))
    lower_bound = (col("their_room") - sources.metrics["spare_room"]) / col(
        "their_weight"
    )
    words_per_weight = running_totals.rows.agg(F.max(lower_bound)).scalar()
    target = least(capacity, greatest(weight * words_per_weight, lit(0.0))).alias(
        "target"
    )
    return materialize(
        sources.frame.select("source", "documents", "source_size", target),
        most_documents=zeroifnull(F.max("documents")),
    )


def _sampling_rate() -> Column:
    """Return the fractional copies per document that would meet the source's target exactly."""
    return zeroifnull(try_divide("target", "source_size"))


def _round_copies(
    sizes: DataFrame, targets: SizedFrame, seed: int, fan_in: int, closest: bool
) -> DataFrame:
    """Add an integer ``copies`` count to each document, using one pass per tree level."""
    rate = _sampling_rate()
    row_hash = xxhash64(lit(seed), *ROW_KEY_COLUMNS)
    pending = lookup_join(
        sizes, targets, ["source"], row_counts="documents"
    ).withColumns(
        {
            "copies": floor(rate),
            "chance": rate - floor(rate),
            "lot": row_hash,
            "node": pmod(row_hash, ceil(col("documents") / fan_in)),
        }
    )
    is_unresolved = (col("chance") > 0) & (col("chance") < 1)
    resolved, subtree_size = [], fan_in
    while True:
        at_root = subtree_size >= targets.metrics["most_documents"]
        rounded = materialize(_round_nodes(pending, at_root, closest)).frame
        resolved.append(rounded.where(~is_unresolved))
        if at_root:
            break
        parent_columns = {"node": floor(col("node") / fan_in), "lot": xxhash64("lot")}
        pending = rounded.where(is_unresolved).withColumns(parent_columns)
        subtree_size = subtree_size * fan_in
    copies = col("copies") + col("chance").cast("long")
    return reduce(DataFrame.union, resolved).withColumn("copies", copies)


def _round_nodes(docs: DataFrame, at_root: bool, closest: bool) -> DataFrame:
    """Round each ``chance`` to 0 or 1, leaving at most one unresolved per non-root node."""

    def round_node(node: pa.Table) -> pa.Table:
        # Process large documents first so that the unresolved one tends to be small.
        node = node.sort_by([("size", "descending"), ("lot", "ascending")])
        rng = np.random.default_rng(int(node["lot"].to_numpy().view(np.uint64).sum()))
        probs = pivotal_round(node["chance"].to_pylist(), node["size"].to_pylist(), rng)
        if at_root:
            threshold = 0.5 if closest else rng.random()
            probs = [float(threshold < prob) for prob in probs]
        return node.set_column(node.schema.get_field_index("chance"), "chance", [probs])

    return docs.groupBy("source", "node").applyInArrow(
        round_node, docs.schema.toNullable()
    )


def pivotal_round(
    probs: Sequence[float], sizes: Sequence[int], rng: np.random.Generator
) -> list[float]:
    """Round inclusion probabilities to 0 or 1, leaving at most one fractional.

    Preserves both the size-weighted sum and the expected value of each probability.
    """
    probs, pivot = list(probs), None
    for i, draw in enumerate(rng.random(len(probs)).tolist()):
        if not sizes[i]:
            probs[i] = float(draw < probs[i])
        elif pivot is not None and 0 < probs[i] < 1:
            mass = probs[pivot] * sizes[pivot] + probs[i] * sizes[i]
            pivot_up = _allocate_pair_mass(mass, sizes[pivot], sizes[i])
            pivot_down = _allocate_pair_mass(mass, sizes[i], sizes[pivot])[::-1]
            increase_pivot = (
                draw * (pivot_up[0] - pivot_down[0]) < probs[pivot] - pivot_down[0]
            )
            probs[pivot], probs[i] = pivot_up if increase_pivot else pivot_down
            if not 0 < probs[pivot] < 1:
                pivot = None
        if 0 < probs[i] < 1:
            pivot = i
    return probs


def _allocate_pair_mass(mass: float, size_a: int, size_b: int) -> tuple[float, float]:
    """Return two documents' probabilities after allocating as much mass as possible to the first."""
    return (
        (mass / size_a, 0.0)
        if mass < size_a
        else (1.0, min((mass - size_a) / size_b, 1.0))
    )
