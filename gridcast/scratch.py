"""Scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.files import get_fs_and_path

SCRATCH_ROOT_CONFIG_KEY = "spark.checkpoint.dir"

_APP_DIR_NAME = f"gridcast-{uuid4().hex}"
_created_dirs: set[str] = set()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike caching, it holds no memory, and
    downstream plans get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SCRATCH_ROOT_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SCRATCH_ROOT_CONFIG_KEY} to a folder that all executors can reach"
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this process's subdirectory of the scratch root, the only path that the library ever deletes."""
    app_dir = f"{get_scratch_root(spark)}/{_APP_DIR_NAME}"
    if app_dir not in _created_dirs:
        file_system, path = get_fs_and_path(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _created_dirs.add(app_dir)
    return app_dir
