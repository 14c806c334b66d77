"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from provider_atlas.files import Folder
from provider_atlas.session import changed_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORKSPACE_SETTINGS = {
    # Without this, shuffle files remain on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile larger methods, so have Spark generate several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

Store = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir() or ""
    if conf_dir and not posixpath.dirname(current_dir).endswith(
        posixpath.normpath(urlparse(conf_dir).path)
    ):
        sc.setCheckpointDir(conf_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="provider-atlas-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading the result back.

    Unlike a checkpoint, this supports column pruning and gives the optimizer the actual size
    instead of an estimate that compounds with each loop iteration.
    """
    return _save_at(rows, new_path(rows.sparkSession, "rows"))


def _save_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a `save` function for temporary tables that are deleted when the context exits.

    Within the context, shuffle files are cleaned up after each action, so a multi-step job only
    needs enough disk space for its largest step.
    """
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    with changed_settings(spark, WORKSPACE_SETTINGS), scratch_dir.temporary(
        "workspace"
    ) as name:
        yield lambda rows: _save_at(
            rows, scratch_dir.path_of(f"{name}/{uuid.uuid4().hex}")
        )


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize rows with `checkpoint` or `save`, collecting metrics in the same pass."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    values = observation.get
    return materialized_df, [
        values[f"measure_{index}"] for index in range(len(metrics))
    ]


def materialize_with_count(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize rows with `checkpoint` or `save`, counting them in the same pass."""
    materialized_df, (count,) = materialize_with_metrics(
        materialize, rows, F.count("*")
    )
    return materialized_df, count
