"""Run an operator in steps whose results are materialized to the shared checkpoint directory.

A materialized step survives executor loss. Its shuffle files are no longer needed and are cleaned
up immediately, so a job needs disk space for its largest step rather than for all steps combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.session import session_settings
from tillroll.sources.scratch import Materializer, intermediates

_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each row is a whole document, so limit Arrow batches by bytes rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that eagerly materializes a DataFrame for the lifetime of the context."""
    with session_settings(spark, _SPARK_CONF), intermediates() as checkpoint:
        yield checkpoint
