"""Tables of a whole period, published together or not at all.

A period's tables are written to a fresh folder. Only when all are complete is
it marked, by creating one empty file, and readers take the newest folder with a
mark. A job that stops half-way leaves a folder that nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARK = "_PUBLISHED"


def _path(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_period(root: str, as_of) -> str:
    """A folder below ``root`` for one attempt at the period that ends at ``as_of``."""
    return f"{root.rstrip('/')}/{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, period: str) -> None:
    mark, files = _path(spark, f"{period}/{MARK}")
    files.create(mark).close()


def latest_period(spark: SparkSession, root: str) -> str | None:
    """The published folder of the latest period; of several attempts, the last one published."""
    marks, files = _path(spark, f"{root.rstrip('/')}/*/{MARK}")
    found = [(m.getPath().getParent(), m.getModificationTime()) for m in files.globStatus(marks) or []]
    if not found:
        return None
    return max(found, key=lambda f: (f[0].getName().split("-")[0], f[1]))[0].toString()
