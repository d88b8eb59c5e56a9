"""Job discovery and registration of the operational views in Spark SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from coldaisle.plans import compute, network, workloads
from coldaisle.sources.estate import Estate
from coldaisle.topology.edges import dependency_graph

JOB_PACKAGES = (
    "analytics",
    "ingest",
    "inventory",
    "questions",
    "reports",
    "streaming",
    "telemetry",
    "topology",
)
VIEWS = (
    compute.site_view,
    compute.rack_view,
    compute.server_view,
    compute.vm_view,
    compute.capacity_view,
    compute.hierarchy_view,
    network.device_view,
    network.backbone_view,
    network.attachment_view,
    network.path_view,
    workloads.pod_view,
    workloads.application_view,
    dependency_graph,
)


def register_views(estate: Estate) -> list[str]:
    """Register each operational view as a temporary view named after its function, and return the names."""
    for view in VIEWS:
        view(estate).createOrReplaceTempView(view.__name__)
    return [view.__name__ for view in VIEWS]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    packages = [
        importlib.import_module(f"{__package__}.{name}") for name in JOB_PACKAGES
    ]
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
