"""Ship task-side Python code with the task.

Functions that run inside Spark tasks (pandas UDFs, co-grouped and per-batch
functions) live in a few modules. Registering those modules for pickling by
value sends their code with each task, so executors need only numpy, pandas
and pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
