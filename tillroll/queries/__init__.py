"""Expose each job as a function of ``(spark, data_dir)``, where ``data_dir`` holds the Parquet input tables.

Queries that write results use a new folder under ``spark.checkpoint.dir``; call the job in
``plans`` or ``streaming`` to choose the folder. Each ``<QUERY>_SQL`` constant is an independent
reference implementation in DuckDB SQL, which the tests compare with the Spark result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__):
        if module.name != "inputs":
            queries.update(
                inspect.getmembers(
                    importlib.import_module(f"{__name__}.{module.name}"), _is_query
                )
            )
    return queries


def _is_query(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and list(inspect.signature(member).parameters) == [
        "spark",
        "data_dir",
    ]
