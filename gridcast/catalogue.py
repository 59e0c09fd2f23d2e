"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridcast.jobs import (
    analysis,
    cleaning,
    evaluation,
    exploration,
    forecasts,
    form,
    lap_time_models,
    loading,
    matrices,
    position_models,
    records,
    releases,
    requests,
    seasons,
    serving,
    weather,
)
from gridcast.streaming import entries as entry_streams
from gridcast.streaming import predictions as prediction_streams
from gridcast.streaming import weather as weather_streams

_MODULES = (
    loading,
    cleaning,
    weather,
    records,
    form,
    exploration,
    matrices,
    lap_time_models,
    position_models,
    analysis,
    evaluation,
    requests,
    serving,
    forecasts,
    seasons,
    releases,
    entry_streams,
    weather_streams,
    prediction_streams,
)


def _is_job(name: str, member: object) -> bool:
    """Check whether a member is a public function that takes `spark` first and returns a DataFrame."""
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member) and member.__module__ == module.__name__
}
