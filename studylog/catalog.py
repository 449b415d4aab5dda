"""Discovery of the queries that can be run by name on a data folder.

A query is a function called ``<name>_query`` that takes a session and a data folder (see
`studylog.sources.tables`) and returns a DataFrame. Any data it writes goes to scratch space.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studylog import analytics, audits, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SUFFIX = "_query"


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in (plans, audits, analytics, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if name.endswith(_QUERY_SUFFIX):
                    queries[name.removesuffix(_QUERY_SUFFIX)] = member
    return queries
