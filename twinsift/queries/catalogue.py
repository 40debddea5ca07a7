"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from twinsift.queries import (
    indexing,
    learning,
    matches,
    pairs,
    preparation,
    reports,
    sketches,
    stories,
    streams,
    tuning,
)

_QUERY_MODULES = (
    reports,
    preparation,
    pairs,
    matches,
    stories,
    tuning,
    sketches,
    learning,
    indexing,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
