"""Stage outputs shared by the jobs of one Spark application.

The price table and the combined ledger feed almost every job. They are written
once to the table store and reused by later jobs of the same application while
their inputs are unchanged: the key combines the input files' names, sizes and
modification times, the job parameters, the package's code and the application
id. Any change to inputs or code, or a new application, computes them afresh.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from typing import Callable

from pyspark.sql import DataFrame

from acbflow.plans.tables import store_for
from acbflow.sources.store import input_fingerprint
from acbflow.sources.tables import table_path


@lru_cache(maxsize=1)
def code_digest() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    h.update(name.encode())
                    h.update(f.read())
    return h.hexdigest()


def stage(t, name: str, inputs: tuple[str, ...], params: dict, make: Callable[[], DataFrame], keep: bool = True) -> DataFrame:
    """Read the stored stage if it is current for these inputs, else compute and store it.

    Without ``keep`` it is not stored, which spares jobs that read it once from writing it.
    """
    spark = t.spark
    store = store_for(spark, t.data_dir, "stages")
    key = {**params, "stage": name, "code": code_digest(), "app": spark.sparkContext.applicationId}
    fp = input_fingerprint(spark, [table_path(t.data_dir, n) for n in inputs], key)
    if store.is_current(name, fp):
        return store.read(name)
    return store.write(make(), name, fp) if keep else make()
