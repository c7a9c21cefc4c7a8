"""The reporting store: one Parquet folder per named table under a root folder.

Writing replaces the table of that name; numeric nulls are stored as 0 by
default, as the reporting tables are kept. Reading checks that the table
exists and fails with a clear message naming it otherwise.

``VersionedStore`` keeps several such stores, one for each build, under one
root. A build becomes visible as a whole when its manifest is in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.cleaning import zero_fill_numeric


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


class MissingTableError(LookupError):
    """A stored table that a job needs is not in the store."""


class TableStore:
    """Named tables under ``root``, replaced as a whole on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame, zero_fill: bool = True) -> None:
        """Replace table ``name`` with ``df`` (numeric nulls as 0 unless ``zero_fill`` is off)."""
        out = zero_fill_numeric(df) if zero_fill else df
        out.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))

    def write_all(self, tables: dict[str, DataFrame], zero_fill: bool = True,
                  concurrency: int = 4) -> None:
        """Write several independent tables, submitting up to ``concurrency`` jobs at once.

        Each write is its own Spark job; submitting them together lets the
        scheduler overlap their small stages instead of idling between jobs.
        The first failure is raised after the other writes have finished.
        """
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            futures = [pool.submit(self.write, name, df, zero_fill) for name, df in tables.items()]
        for f in futures:
            f.result()

    def read(self, name: str) -> DataFrame:
        """Table ``name`` as stored; raises MissingTableError if it was never written."""
        if not self.exists(name):
            raise MissingTableError(
                f"stored table '{name}' not found under {self.root}; build the report tables first")
        return self.spark.read.parquet(self.path(name))


class VersionedStore:
    """Complete builds of a set of tables, published one after the other.

    ``builds/<id>``            the tables of one build
    ``manifests/<version>``    names the build of a published version

    A manifest is written under another name and then renamed, which a file system does at
    once or not at all. Readers go by the manifests alone, so they never see a build
    that is under way or was stopped, and a published version never changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifests(self) -> dict[int, dict]:
        """The published versions in order, each with its build and the facts published with it."""
        fs, folder = _fs_path(self.spark, f"{self.root}/manifests")
        if not fs.exists(folder):
            return {}
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        found = {}
        for status in fs.listStatus(folder):
            if status.getPath().getName().isdigit():
                file = fs.open(status.getPath())
                try:
                    found[int(status.getPath().getName())] = json.loads(read(file, "UTF-8"))
                finally:
                    file.close()
        return dict(sorted(found.items()))

    def version(self, number: int | None = None) -> TableStore:
        """The tables of a published version, by default the newest."""
        known = self.manifests()
        if not known or (number is not None and number not in known):
            raise MissingTableError(f"no published version {number or ''} under {self.root}")
        return self._build(known[max(known) if number is None else number]["build"])

    def _build(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/builds/{name}")

    @contextmanager
    def publish(self, **facts: str) -> Iterator[TableStore]:
        """A new, empty store that becomes the next version if the block ends without an error.

        ``facts`` are kept with the version. If another build was published meanwhile, this one
        isn't, and the call fails.
        """
        number = max(self.manifests(), default=0) + 1
        name = uuid.uuid4().hex[:12]
        yield self._build(name)
        fs, manifest = _fs_path(self.spark, f"{self.root}/manifests/{number}")
        _, draft = _fs_path(self.spark, f"{self.root}/manifests/.{name}")
        file = fs.create(draft, False)
        file.write(json.dumps({"build": name} | facts).encode())
        file.close()
        if fs.exists(manifest) or not fs.rename(draft, manifest):
            raise FileExistsError(f"version {number} was published by another build")
