"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelspark import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that require exactly ``spark`` and ``source_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required_params == ["spark", "source_dir"] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))
