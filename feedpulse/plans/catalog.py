"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedpulse.plans import (
    clusters,
    engagement,
    ingest,
    models,
    posts,
    sentiment,
    text,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            topics,
            posts,
            engagement,
            text,
            sentiment,
            clusters,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
