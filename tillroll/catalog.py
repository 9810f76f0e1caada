"""Registry of built-in queries: every public function in the ``queries`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import queries as model_queries
from tillroll.plans import queries as plan_queries
from tillroll.reports import queries as report_queries
from tillroll.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plan_queries, report_queries, stream_queries, model_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
