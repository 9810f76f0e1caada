"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized result is computed only once, survives executor loss, and gives Spark accurate
size statistics. Joins then broadcast it only if it is actually small, and otherwise shuffle it
in a form that allows skewed partitions to be split.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder
from tillroll.sources.parquet_files import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root
    if spark.conf.get("spark.master").partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@lru_cache(maxsize=None)
def _get_application_folder(spark: SparkSession, root: str) -> Folder:
    folder = Folder(spark, root).fresh("tillroll").create()
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Allocate a shared scratch directory that is deleted when the application exits."""
    return _get_application_folder(spark, get_shared_root(spark)).fresh(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back. Files are deleted on application exit."""
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows")
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits.

    ``spark`` is the session used to read the data back, and defaults to the DataFrame's session.
    """
    folder = create_scratch_folder(spark or rows.sparkSession, "rows")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


@contextmanager
def intermediates() -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def _materialize_to_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    parquet_writer(rows).save(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
