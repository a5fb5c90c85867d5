"""Shipping executor-side Python with the task instead of installing the package.

Modules whose functions run inside ``mapInPandas`` register themselves here, so
Spark's serializer sends their code by value and executors need nothing but
PySpark, pandas and the standard library.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
