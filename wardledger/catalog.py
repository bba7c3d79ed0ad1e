"""Discovery of the library's queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "jobs", "analytics", "audits", "models", "steps")


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose required parameters are exactly `spark` and `source`, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if query.__module__ == info.name and _is_query(query)
            }
    return queries


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "source"] and not function.__name__.startswith("_")
