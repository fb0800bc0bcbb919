"""A five-stage pipeline that turns raw documents into sharded training data.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet
tables described in :mod:`desklens.llm.queries`. Its input is the full output of the previous stage.
All stages return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from desklens.llm.decontamination import BenchmarkWindows
from desklens.llm.queries import (
    NUM_SHARDS,
    read,
    read_documents,
    build_standard_mix,
    train_toxicity_chain,
)
from desklens.llm.sharding import ShardTree, assign_shards, write_shards
from desklens.llm.simhash import drop_near_duplicates
from desklens.llm.toxicity import drop_toxic
from desklens.session import get_session
from desklens.sources import files
from desklens.sources.parquet import write_table
from desklens.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and drop documents it flags as toxic."""
    return drop_toxic(
        docs,
        train_toxicity_chain(docs, read(spark, sf_dir, "labels")),
        reject=["toxic"],
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    windows = BenchmarkWindows(read(spark, sf_dir, "benchmark"), window_words=13)
    return windows.drop_contaminated(docs, min_percent=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count."""
    return build_standard_mix(docs).documents()


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot in that shard's shuffled order."""
    return assign_shards(docs, ShardTree.even(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results are written to ``work_dir`` if given, otherwise to scratch space. Rerunning with the
    same ``work_dir`` resumes after the last completed stage.
    """
    work_dir = work_dir or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work_dir}/{stage_number}-{name}"
        if not files.exists(spark, f"{path}/{files.SUCCESS_MARKER}"):
            write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "work", help="the folder for the stages' results; a rerun goes on there"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(get_session(), args.tables, args.work), args.shards)


if __name__ == "__main__":
    main()
