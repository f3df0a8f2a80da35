"""Work directories and reliable checkpoints that survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.session import session_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetmeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return the directory for a job's tables and progress state.

    Reusing a ``work_dir`` resumes the job where it stopped. Without one, the job starts from
    scratch in a new subdirectory of the checkpoint directory.
    """
    return (
        str(work_dir)
        if work_dir
        else f"{get_checkpoint_dir(spark)}/fleetmeter-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``materialize`` and immediately clean up its shuffle files."""
    with session_setting(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        # The config is read when a DataFrame is created, so a new DataFrame is needed.
        return materialize(df.select("*"))
