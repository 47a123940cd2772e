"""Registry of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import queries as analytics
from adtally.audits import queries as audits
from adtally.models import queries as models
from adtally.plans import queries as jobs
from adtally.plans import steps
from adtally.streaming import queries as streams

type Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (jobs, steps, streams, audits, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
