"""Where jobs keep the tables they write."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from acbflow.session import shared_dir
from acbflow.sources.store import TableStore


def store_for(spark: SparkSession, data_dir: str, area: str = "tables") -> TableStore:
    """The table store of one input folder, below the session's shared folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/acbflow/{area}/{key}")
