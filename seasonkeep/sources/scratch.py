"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.errors import SeasonkeepError
from seasonkeep.session import session_settings
from seasonkeep.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir:
            if not current_dir.startswith(
                filesystem.qualify_path(spark, configured_dir) + "/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise SeasonkeepError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="seasonkeep-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet for compact storage, fast counts and column pruning.

    The write's shuffle files are no longer needed, so Spark cleans them up immediately. This
    requires a session-wide setting, so use ``materialize`` in steps that run concurrently.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` for temporary tables that are deleted on exit.

    Only the uniquely named directories created through this context manager are deleted.
    """
    temp_dirs = []

    def store(df: DataFrame, purpose: str) -> DataFrame:
        temp_dirs.append(temp_dir := new_scratch_path(spark, purpose))
        return _write_and_reload(df, temp_dir)

    try:
        yield store
    finally:
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, temp_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
