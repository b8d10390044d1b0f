"""Places on shared storage: outputs that are replaced as a whole, and signs of changed input.

A place holds numbered versions of one output. A version counts once its name stands
under ``published``, which happens after all its files are written, in one step. So a
reader finds the last whole version at any moment, also while the next one is written or
after a crash. Nothing is deleted: queries that still read an older version finish.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import checkpoint_root


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def place(spark: SparkSession, folder: str, name: str) -> str:
    """The fixed place, under the session's checkpoint folder, of output ``name`` for input ``folder``."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/lexigraph/output/{source}/{name}"


def input_digest(spark: SparkSession, folder: str, *tables: str) -> str:
    """A short text that changes when a file of one of the input tables is added, removed or rewritten."""
    paths = [f"{folder.rstrip('/')}/{table}.parquet" for table in tables]
    files = spark.read.format("binaryFile").load(paths)
    file = F.xxhash64("path", "length", "modificationTime")
    n, digest = files.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(file), F.lit(0))).first()
    return f"{n}-{digest & (2**64 - 1):016x}"


def _published(spark: SparkSession, root: str) -> list[str]:
    fs, hpath = file_system(spark, f"{root}/published")
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the last version published at ``root``; None if there is none."""
    names = _published(spark, root.rstrip("/"))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def version_number(version: str) -> int:
    return int(version.rsplit("/", 1)[-1].split("-")[0])


@contextmanager
def next_version(spark: SparkSession, root: str, number: int | None = None) -> Iterator[str]:
    """A new folder to write to, published at ``root`` when the block ends without an error.

    Versions are numbered on, or as the caller says; the greatest number is the current one.
    """
    root = root.rstrip("/")
    if number is None:
        names = _published(spark, root)
        number = version_number(names[-1]) + 1 if names else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    yield f"{root}/{name}"
    fs, marker = file_system(spark, f"{root}/published/{name}")
    fs.create(marker, False).close()


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new version at ``root`` and read it back."""
    with next_version(df.sparkSession, root) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
