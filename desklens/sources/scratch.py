"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from desklens.sources.files import make_temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return make_temporary_folder(
        spark, f"{_shared_root(spark)}/desklens-{purpose}-{uuid4().hex}"
    )


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")
