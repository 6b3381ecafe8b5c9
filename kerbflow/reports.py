"""Discovery of report jobs that can be run by name on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def available_reports() -> dict[str, Report]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in the job packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_report(function)
    }


def summary(function: Callable) -> str:
    """Return the first line of a job's docstring."""
    return (function.__doc__ or "").partition("\n")[0]


def _is_report(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
