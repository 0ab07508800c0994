"""Discovery of the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgermill import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function in `streaming`, `models` or a subpackage of `plans` whose first two parameters
    are ``(spark, data_dir)``.
    """
    plan_packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module_info.ispkg
    ]
    jobs = {}
    for package in [*map(importlib.import_module, plan_packages), streaming, models]:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("`", "")
