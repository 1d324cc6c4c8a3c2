"""Versioned tables: every write goes to a new version folder.

A version holds one or more named parts (for a ledger: its totals) and a
one-row metadata record (its load mark, the files it admitted). The metadata
is written last and is the commit: readers see only versions whose metadata
is complete, so a crash mid-write leaves the previous version in force, and a
path being read is never overwritten.

    <path>/v=000003/<part>/      Parquet
    <path>/v=000003/_meta/       meta.json, then _SUCCESS, which marks the commit
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- file system -----------------------------------------------------------

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        p, fs = self._fs_path(self.path)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and self._exists(f"{self.path}/{name}/_meta/_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    # -- read and write -----------------------------------------------------------

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._dir(version)}/{part}")

    def meta(self, version: int | None = None) -> dict | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        jvm = self.spark.sparkContext._jvm
        p, fs = self._fs_path(f"{self._dir(version)}/_meta/meta.json")
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def _write_meta(self, base: str, meta: dict) -> None:
        """The metadata record, then the marker that commits the version."""
        text = json.dumps(meta, default=str).encode("utf-8")
        p, fs = self._fs_path(f"{base}/_meta/meta.json")
        out = fs.create(p, True)
        try:
            out.write(bytearray(text))
        finally:
            out.close()
        marker, _ = self._fs_path(f"{base}/_meta/_SUCCESS")
        fs.create(marker, True).close()

    def commit(self, parts: dict[str, DataFrame], meta: dict, version: int | None = None,
               partition_by: dict[str, list[str]] | None = None, max_records_per_file: int | None = None) -> int:
        """Writes the parts, then the metadata that commits them; returns the version.

        Writing the same version again (a replayed step) replaces it with the same content.
        `max_records_per_file` bounds the size of each Parquet file of large parts.
        """
        if version is None:
            latest = self.latest()
            version = 1 if latest is None else latest + 1
        base = self._dir(version)
        for name, df in parts.items():
            writer = df.write.mode("overwrite")
            if max_records_per_file:
                writer = writer.option("maxRecordsPerFile", max_records_per_file)
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{base}/{name}")
        self._write_meta(base, meta)
        return version
