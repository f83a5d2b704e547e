"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boursework.queries import (
    companies,
    exchange_jobs,
    filing_content,
    filing_jobs,
    fundamentals,
    news_content,
    news_jobs,
    price_analytics,
    price_history,
    price_jobs,
    refresh,
    streams,
)

_QUERY_MODULES = (
    price_jobs,
    price_history,
    price_analytics,
    news_jobs,
    news_content,
    filing_jobs,
    filing_content,
    fundamentals,
    companies,
    streams,
    refresh,
    exchange_jobs,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
