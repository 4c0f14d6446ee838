"""Named tables in a shared folder, with atomic replacement.

Each table lives under ``<root>/tables/<name>/`` as numbered version folders
(``v=000001`` ...). A version becomes visible once its ``_COMMITTED`` marker
exists, and readers always take the newest committed version, so a reader
sees either the old or the new contents of a replaced table, never a partial
write. Append-only (streamed) tables keep appending into their current
version; the file sink's own log makes each micro-batch visible atomically.
Stream checkpoints live beside the tables, one per (table, version), so a
rebuilt version always starts with a fresh checkpoint.

Paths go through the Hadoop FileSystem API, so the root may be any folder the
cluster shares (HDFS, object stores, NFS).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_COMMITTED"
PROPERTIES = "_PROPERTIES.json"
BUCKETS = "_BUCKETS-"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[tuple[str, int]] = set()   # versions that this object wrote in full

    # -- layout -------------------------------------------------------------
    def table_root(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_root(name)}/v={version:06d}"

    def checkpoint_path(self, name: str, version: int) -> str:
        return f"{self.root}/checkpoints/{name}/v={version:06d}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    # -- file system helpers ------------------------------------------------
    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _versions(self, name: str) -> list[int]:
        root = self._Path(self.table_root(name))
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            part = status.getPath().getName()
            if part.startswith("v=") and part[2:].isdigit():
                found.append(int(part[2:]))
        return sorted(found)

    # -- versions -----------------------------------------------------------
    def committed_versions(self, name: str) -> list[int]:
        return [v for v in self._versions(name)
                if self.exists(f"{self.version_path(name, v)}/{MARKER}")]

    def current_version(self, name: str, before: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions(name) if before is None or v < before]
        return versions[-1] if versions else None

    def next_version(self, name: str) -> int:
        versions = self._versions(name)
        return (versions[-1] + 1) if versions else 1

    def commit(self, name: str, version: int, comment: str = "", quality: str = "",
               built_from: dict | None = None) -> None:
        """``built_from`` names the contents of the tables that this version was computed from."""
        path = self.version_path(name, version)
        self._write_text(f"{path}/{PROPERTIES}", json.dumps(
            {"comment": comment, "quality": quality, "built_from": built_from}))
        self._write_text(f"{path}/{MARKER}", "")

    def properties(self, name: str) -> dict:
        version = self.current_version(name)
        if version is None:
            return {}
        return json.loads(self._read_text(f"{self.version_path(name, version)}/{PROPERTIES}"))

    def contents(self, name: str) -> str | None:
        """Names what a table holds now: its version and the last batch appended to that."""
        version = self.current_version(name)
        if version is None:
            return None
        path = self.version_path(name, version)
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]
        appended = sorted((int(n.partition("=")[2]) for n in names if n.startswith("epoch=")), reverse=True)
        # A batch whose write broke off is not counted.
        whole = next((n for n in appended if self.exists(f"{path}/epoch={n}/_SUCCESS")), None)
        batches = appended if whole is None else [whole]
        if "_spark_metadata" in names:   # the log of the streaming file sink
            log = self._fs.listStatus(self._Path(f"{path}/_spark_metadata"))
            batches += [int(n) for n in (s.getPath().getName().partition(".")[0] for s in log) if n.isdigit()]
        return f"{version}:{max(batches, default='')}"

    def drop_old_versions(self, name: str) -> list[str]:
        """Delete all versions but the current one that this object has written itself.

        Returns the folders of older versions that others wrote; their owner has to delete them.
        """
        left = []
        for version in self._versions(name):
            if version == self.current_version(name):
                continue
            if (name, version) in self._written:
                self._fs.delete(self._Path(self.version_path(name, version)), True)
                self._written.discard((name, version))
            else:
                left.append(self.version_path(name, version))
        return left

    # -- settings that later runs keep to --------------------------------------
    def set_cutoff(self, micros: int) -> None:
        """Documents ingested before this time (microseconds since 1970) are not stored any more."""
        self._write_text(f"{self.state_path('retention')}/cutoff", str(max(micros, self.cutoff() or micros)))

    def cutoff(self) -> int | None:
        path = f"{self.state_path('retention')}/cutoff"
        return int(self._read_text(path)) if self.exists(path) else None

    def unexpired(self, df: DataFrame) -> DataFrame:
        """Rows whose ``ingested_at`` is not past the retention date, if one is set."""
        cutoff = self.cutoff()
        return df if cutoff is None else df.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(cutoff)))

    # -- reads and writes ---------------------------------------------------
    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = version if version is not None else self.current_version(name)
        if version is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        if bucketed := self._buckets(self.version_path(name, version)):
            schema = StructType.fromJson(bucketed["schema"])
            paths = [f"{self.version_path(name, version)}/epoch={batch}/bucket={bucket}" for bucket, batch in bucketed["batches"].items()]
            return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.version_path(name, version))
        # Tables appended batch by batch keep one folder per micro-batch
        # (``epoch=N``); that layout column is not part of the table.
        return df.drop("epoch") if "epoch" in df.columns else df

    def replace(self, df: DataFrame, name: str, comment: str = "", quality: str = "",
                version: int | None = None, built_from: dict | None = None,
                batch: int | None = None) -> int:
        """Write ``df`` as a new version and switch readers to it; returns the version.

        With ``batch`` the rows are written as that batch, so that later batches can be appended.
        """
        version = version if version is not None else self.next_version(name)
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path if batch is None else f"{path}/epoch={batch}")
        self._written.add((name, version))
        self.commit(name, version, comment, quality, built_from)
        return version

    def _buckets(self, path: str, before: int | None = None) -> dict | None:
        """Which batch last wrote each bucket of a table, as of its last batch (``before`` another)."""
        if not self.exists(path):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]
        batches = [int(n[len(BUCKETS):]) for n in names if n.startswith(BUCKETS)]
        batches = [n for n in batches if before is None or n < before]
        return json.loads(self._read_text(f"{path}/{BUCKETS}{max(batches)}")) if batches else None

    def replace_buckets(self, df: DataFrame, touched: list[int], name: str, batch: int,
                        comment: str = "", quality: str = "") -> None:
        """Replace only the ``touched`` buckets of a table by the rows of ``df`` (column ``bucket``).

        Readers see a bucket in the state of the last batch that wrote it. A small file that says
        which batch that is makes the change visible at once; a batch written again overwrites only itself.
        """
        path = self.version_path(name, 1)
        df.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/epoch={batch}")
        held = (self._buckets(path, before=batch) or {"batches": {}})["batches"]
        held = {bucket: at for bucket, at in held.items() if int(bucket) not in touched}
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{path}/epoch={batch}"))]
        held |= {n.partition("=")[2]: batch for n in names if n.startswith("bucket=")}
        self._write_text(f"{path}/{BUCKETS}{batch}", json.dumps({"schema": df.drop("bucket").schema.jsonValue(), "batches": held}))
        if not self.has(name):
            self.commit(name, 1, comment, quality)

    def register_view(self, name: str) -> DataFrame:
        """Expose the current version to SQL under the table's name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def append_stream(self, stream: DataFrame, name: str, comment: str = "", quality: str = "",
                      version: int | None = None, commit: bool = True) -> int:
        """Append a stream to a table until its input is drained (``availableNow``).

        Without an explicit version the current one is appended to (a new table
        starts at version 1). The checkpoint is tied to the version, so a
        restart resumes exactly where the last committed micro-batch ended.
        """
        if version is None:
            version = self.current_version(name) or self.next_version(name)
        query = (stream.writeStream.format("parquet").outputMode("append")
                 .option("path", self.version_path(name, version))
                 .option("checkpointLocation", self.checkpoint_path(name, version))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        if commit and not self.exists(f"{self.version_path(name, version)}/{MARKER}"):
            self.commit(name, version, comment, quality)
        return version
