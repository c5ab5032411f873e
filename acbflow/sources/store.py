"""Stored tables with atomic replacement and stage records.

A stored table is a folder ``<root>/<name>`` holding immutable data versions
(``data/<version>``) and append-only commit files (``_commits/<seq>-<version>``).
A commit names the versions that make up the table: one after a write, more after appends.
Writing a table writes a new version, then publishes it by creating one small
commit file; readers take the newest commit. So:

* a half-written version is never visible (it has no commit yet);
* replacing a table's contents is one atomic file creation, and a rerun on the
  same input publishes equal contents;
* nothing is ever deleted, so concurrent readers of an older version are safe.

Commit files also record a fingerprint of the inputs that produced the version,
which lets a restarted job skip stages that already completed on the same input.
All file operations go through the Hadoop FileSystem API, so the root may be on
any storage Spark can write to.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths
    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> str:
        return f"{self._table(name)}/_commits"

    # -- reading
    def latest_commit(self, name: str) -> dict | None:
        d = self._Path(self._commits(name))
        if not self._fs.exists(d):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d))
        names = [n for n in names if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{self._commits(name)}/{names[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def exists(self, name: str) -> bool:
        return self.latest_commit(name) is not None

    def parts_of(self, name: str) -> list[str]:
        """The data versions that make up the table; none if it was never written."""
        c = self.latest_commit(name)
        return [] if c is None else c.get("parts") or [c["version"]]

    def read(self, name: str) -> DataFrame:
        parts = self.parts_of(name)
        if not parts:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(*[f"{self._table(name)}/data/{p}" for p in parts])

    def is_current(self, name: str, fingerprint: str) -> bool:
        c = self.latest_commit(name)
        return c is not None and c.get("fingerprint") == fingerprint

    # -- writing
    def write(
        self,
        df: DataFrame,
        name: str,
        fingerprint: str = "",
        sort_by: list[str] | None = None,
        meta: dict | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new contents of ``name`` and publish it atomically."""
        return self._write(df, name, [], fingerprint, sort_by, meta)

    def append(self, df: DataFrame, name: str, meta: dict | None = None) -> DataFrame:
        """Add rows to ``name`` without writing its earlier rows again; returns the added rows."""
        return self._write(df, name, self.parts_of(name), "", None, meta)

    def _write(self, df: DataFrame, name: str, earlier: list[str], fingerprint: str, sort_by: list[str] | None, meta: dict | None) -> DataFrame:
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._table(name)}/data/{version}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._publish(name, version, fingerprint, {"parts": [*earlier, version], **(meta or {})})
        return self.spark.read.parquet(path)

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        """The table's current contents, or ``empty`` when it has never been written."""
        return self.read(name) if self.exists(name) else empty

    def _publish(self, name: str, version: str, fingerprint: str, meta: dict) -> None:
        body = json.dumps({"version": version, "fingerprint": fingerprint, "committed_at": time.time(), **meta})
        final = self._Path(f"{self._commits(name)}/{version}.json")
        tmp = self._Path(f"{self._commits(name)}/.{version}.json.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise OSError(f"could not publish {final}")


def input_fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Names, sizes and modification times of the input files, plus job parameters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        files = []
        while it.hasNext():
            s = it.next()
            files.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
        parts.append("|".join(sorted(files)))
    parts.append(json.dumps(params or {}, sort_keys=True, default=str))
    import hashlib

    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()
