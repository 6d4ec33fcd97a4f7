"""Make Python helpers that run inside Spark tasks available to executors.

Executors may not have this package installed, so modules whose functions
run in Python workers are pickled by value together with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules.get(module_name)
    if module is not None:
        cloudpickle.register_pickle_by_value(module)
