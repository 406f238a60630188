"""Registry of all jobs by name, each run against a directory of standard tables.

A query takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
use a new directory under ``spark.checkpoint.dir``, then read the output back and return it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardflow.queries import dashboard, flow, gold, live, predictions, silver

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (silver, gold, dashboard, flow, live, predictions)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
