"""Registry of queries that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gatelag.jobs import forecasting, history, ingest, loading, statistics
from gatelag.plans import (
    charts,
    correlations,
    delays,
    drilldowns,
    evaluation,
    fair_rankings,
    features,
    knock_on,
    model_studies,
    predictions,
    profiles,
    quality,
    reliability,
)
from gatelag.streaming import accuracy, arrivals, departures, flights, refresh, scoring

type Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Collect the modules' own public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


REPORTS = _discover_queries(
    profiles,
    quality,
    delays,
    drilldowns,
    fair_rankings,
    reliability,
    knock_on,
    correlations,
    charts,
)
MODELS = _discover_queries(
    features, predictions, model_studies, evaluation, forecasting
)
LOADS = _discover_queries(ingest, loading, history, statistics)
STREAMS = _discover_queries(flights, departures, arrivals, scoring, refresh, accuracy)
QUERIES = REPORTS | MODELS | LOADS | STREAMS
