"""Checkpoint and scratch directories that are shared by all executors and survive executor loss."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from tallymill.paths import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def enable_checkpoints(spark: SparkSession) -> None:
    """Point ``checkpoint()`` and MLlib's iterations at a folder of this application below ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            str(Location(spark, configured_dir) / "")
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the whole cluster can reach"
            )
        temp_dir = Location(spark, "file:" + tempfile.mkdtemp(prefix="tallymill-"))
        temp_dir.remove_at_exit()
        sc.setCheckpointDir(str(temp_dir))


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty shared directory that is deleted when the application exits."""
    enable_checkpoints(spark)
    scratch_dir = (
        Location(spark, spark.sparkContext.getCheckpointDir())
        / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir


def output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return a job's output directory: ``path`` if given, otherwise a new scratch directory."""
    return Location(spark, path) if path else scratch_folder(spark, "output")
