"""Registry of the jobs exposed by the CLI."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fleetmeter.plans import environment
from fleetmeter.plans.assistant import answers, evaluation, traces
from fleetmeter.plans.costs import calls, runs, uploads
from fleetmeter.plans.costs import reports as cost_reports
from fleetmeter.plans.fleet import daily_refresh, loads
from fleetmeter.plans.fleet import reports as fleet_reports
from fleetmeter.plans.gateway import dashboard
from fleetmeter.plans.gateway import reports as gateway_reports
from fleetmeter.plans.governance import access, metadata
from fleetmeter.plans.governance import reports as governed_reports
from fleetmeter.plans.search import documents, vectors
from fleetmeter.streaming import costs as cost_streams
from fleetmeter.streaming import gateway as gateway_streams
from fleetmeter.streaming import telemetry as telemetry_streams
from fleetmeter.streaming import traces as trace_streams

Job = Callable[..., DataFrame]
Subjects = Mapping[str, Sequence[ModuleType]]

SUBJECTS = {
    "Fleet": (fleet_reports, loads, daily_refresh, telemetry_streams),
    "Gateway": (gateway_reports, dashboard, gateway_streams),
    "Costs": (cost_reports, uploads, calls, runs, cost_streams),
    "Governance": (access, governed_reports, metadata),
    "Assistant": (answers, evaluation, traces, trace_streams),
    "Search": (vectors, documents),
    "Environment": (environment,),
}


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Job]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_job(function)
    }


def get_all_jobs(subjects: Subjects = SUBJECTS) -> dict[str, Job]:
    """Return the jobs of all subjects, keyed by name."""
    return {
        name: job
        for modules in subjects.values()
        for name, job in discover_jobs(modules).items()
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
