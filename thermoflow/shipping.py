"""Send the library's executor-side code along with the tasks that run it.

The user-defined source and the user-fold runner execute Python on executors.
Pickling their modules by value ships the code with each task, so executors
need no installed copy of the package (an installed copy works as well).
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

_EXECUTOR_MODULES = (
    "thermoflow.sources.custom",
    "thermoflow.sources.user_function",
    "thermoflow.operators.fold",
    "thermoflow.operators.timeline",
    "thermoflow.streaming.keyed_fold",
)
_done = False


def ship_executor_code() -> None:
    """Register the executor-side modules for pickling by value (idempotent)."""
    global _done
    if _done:
        return
    for name in _EXECUTOR_MODULES:
        cloudpickle.register_pickle_by_value(importlib.import_module(name))
    _done = True
