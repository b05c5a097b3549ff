"""Steps that several corpus operators share."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from tallyspark.session import work_folder

#: The ASCII white space that separates words: space and the characters 9 to 13.
SPACES = " \t\n\v\f\r"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared work folder and read it back.

    The copy cuts the lineage, survives lost executors and gives the optimiser the real
    size. It stays until the shared folder is cleared.
    """
    spark = df.sparkSession
    path = work_folder(spark, name, fresh=True)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def worker_state(key: Any, build: Callable[[], Any]) -> Any:
    """An object kept in the Python worker process from one task to the next.

    The package's functions travel inside the tasks, each time with new module globals, so
    models and caches that should outlive a task are held by the interpreter itself.
    """
    kept = vars(sys).setdefault("_tallyspark_worker_state", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


def drop_worker_state(kind: str) -> None:
    """Let go of the objects in this worker process whose keys begin with ``kind``."""
    kept = vars(sys).get("_tallyspark_worker_state", {})
    for key in [k for k in kept if k[0] == kind]:
        del kept[key]
