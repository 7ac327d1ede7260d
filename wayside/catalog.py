"""Job registry, keyed by name. A job is a public function in `MODULES` that requires only `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wayside.plans.models import clouds, meshes, workflows
from wayside.plans.telemetry import dashboards, metrics, polls
from wayside.plans.traffic import (
    analysis,
    congestion,
    exploration,
    imports,
    logistics,
    prediction,
    reports,
    scheduling,
)
from wayside.streaming import incidents, telemetry, traffic

MODULES = (
    *(
        imports,
        exploration,
        analysis,
        reports,
        logistics,
        scheduling,
        congestion,
        prediction,
    ),
    *(polls, metrics, dashboards),
    *(meshes, clouds, workflows),
    *(incidents, telemetry, traffic),
)


def _is_job(member: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if _is_job(member, module)
}
