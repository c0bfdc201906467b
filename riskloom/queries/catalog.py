"""Look up a predefined query by name and write its result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    deliveries,
    evaluation,
    features,
    preprocessing,
    profiling,
    requests,
    scoring,
    segments,
    training,
)
from riskloom.sources.storage import join_path
from riskloom.sources.tables import write_table

_QUERY_MODULES = (
    profiling,
    deliveries,
    features,
    preprocessing,
    segments,
    training,
    evaluation,
    requests,
    scoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name[0] != "_"
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def run_query(spark: SparkSession, name: str, source: str, output: str) -> DataFrame:
    """Run a predefined query on a data directory and overwrite the output table named after it."""
    return write_table(QUERIES[name](spark, source), join_path(output, name))
