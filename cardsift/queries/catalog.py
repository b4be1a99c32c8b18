"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import cardsift.queries
from cardsift.queries import quick_training


def all_queries(quick: bool = False) -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions by name, using the small-model variants if `quick`."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        cardsift.queries.__path__, "cardsift.queries."
    ):
        if not module_info.name.endswith(
            ("_sql", ".shared", ".catalog", ".quick_training")
        ):
            queries |= _get_public_functions(importlib.import_module(module_info.name))
    return queries | _get_public_functions(quick_training) if quick else queries


def _get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
