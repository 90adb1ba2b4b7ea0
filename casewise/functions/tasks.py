"""Make task-side code travel with the job.

Functions that run inside Python tasks (``mapInPandas``, ``applyInPandas``)
are pickled by reference by default, which needs this package installed on
every executor.  Registering their module for pickling by value ships the code
with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
