"""Tables that are published together and always found whole.

A writer puts all tables of a version into a new folder.  When they are complete, one
empty file appears that bears the version's name; readers take the last such name.  So a
writer may stop anywhere, and readers find either all the earlier tables or all the new
ones.  Creating a file is a single step in every store that Spark writes to, which
renaming or deleting a folder isn't.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str) -> tuple:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _last(spark: SparkSession, base: str) -> str | None:
    place, store = _place(spark, f"{base}/published")
    return max((s.getPath().getName() for s in store.listStatus(place)), default=None) if store.exists(place) else None


def current_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the last complete version under ``base``, or None."""
    last = _last(spark, base)
    return last and f"{base}/versions/{last}"


@contextmanager
def new_version(spark: SparkSession, base: str, made: list[str] | None = None) -> Iterator[str]:
    """A new folder to write tables into; it is published when the block ends without an error.

    Earlier versions stay, as readers may still use them.  A job that publishes often
    passes the same list ``made`` each time: of the versions in it, all written by this
    very job, the last two are kept.
    """
    last = _last(spark, base)
    name = f"{int(last[:12]) + 1 if last else 1:012d}-{uuid.uuid4().hex}"
    yield f"{base}/versions/{name}"
    place, store = _place(spark, f"{base}/published/{name}")
    store.create(place, False).close()
    if made is not None:
        made.append(name)
        while len(made) > 2:
            for part in ("published", "versions"):
                old, store = _place(spark, f"{base}/{part}/{made[0]}")
                store.delete(old, True)
            made.pop(0)
