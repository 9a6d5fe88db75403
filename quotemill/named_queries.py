"""Registry of named queries: every public function in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import queries as analytics
from quotemill.models import queries as models
from quotemill.operators import queries as operators
from quotemill.plans import queries as plans
from quotemill.sources import queries as sources
from quotemill.streaming import queries as streaming

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, operators, plans, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
