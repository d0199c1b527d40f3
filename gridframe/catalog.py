"""Registry of query entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridframe.models import queries as models
from gridframe.plans import queries as plans
from gridframe.reports import queries as reports
from gridframe.sources import queries as sources
from gridframe.streaming import queries as streaming

# Each query takes a SparkSession and the directory of input tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, sources, reports, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
