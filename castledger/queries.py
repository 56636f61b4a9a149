"""Registry of query functions by name. Each takes a Spark session and a snapshot folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from castledger.models import queries as models
from castledger.network import queries as network
from castledger.plans import queries as plans
from castledger.plans import steps as load_steps
from castledger.quality import queries as quality
from castledger.reports import queries as reports
from castledger.streaming import queries as streaming
from castledger.streaming import steps as stream_steps

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reports,
        quality,
        network,
        models,
        plans,
        streaming,
        load_steps,
        stream_steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
