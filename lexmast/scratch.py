"""Reliable checkpoints for intermediate results that must survive executor loss.

Data is stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_CHECKPOINT_MARKER = "_lexmast_checkpoint"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir(sc.master))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage, unless it is local or already checkpointed."""
    if _CHECKPOINT_MARKER in vars(frame) or frame.isLocal():
        return frame
    get_scratch_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    setattr(checkpointed_df, _CHECKPOINT_MARKER, True)
    return checkpointed_df


def checkpoint_to_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``frame`` as Parquet so that later scans benefit from column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _get_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="lexmast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
