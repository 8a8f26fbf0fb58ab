"""The named jobs by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docframe.plans import documents, sales_filters, sales_mutations, sales_reports

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job of the plan modules that takes (spark, tables folder)."""
    out: dict[str, Job] = {}
    for module in (sales_filters, sales_reports, sales_mutations, documents):
        for name in getattr(module, "__dict__"):
            fn = getattr(module, name)
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"] and name not in HELPERS:
                out[name] = fn
    return out


# Functions of the plan modules that are building blocks rather than jobs.
HELPERS = {"run_command", "insert_batch", "delete_one_with_removed"}
