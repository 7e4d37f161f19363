"""Registry for looking up queries and jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pantrylens.plans import (
    build,
    cleaning,
    counties,
    measures,
    merges,
    model,
    pages,
    partners,
    quality,
    refresh,
    streams,
    trends,
    views,
    zips,
)

_MODULES = (
    build,
    views,
    measures,
    counties,
    trends,
    partners,
    zips,
    quality,
    cleaning,
    pages,
    model,
    merges,
    streams,
    refresh,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, source, ...) -> DataFrame`` plan functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )
