"""Byte ranges of shared files, read and written inside tasks.

Spark has no reader for a byte range of a file, so tasks open files themselves
through Arrow's file systems, which reach the same local, HDFS and object stores.
"""

from __future__ import annotations

import gc
import re
import time

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path inside it. Hadoop's short ``file:/x`` form is understood."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def spread_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Deal out rows that name byte ranges.

    The rows are tiny, and Spark would gather them in one task by their size; a
    given number of partitions keeps the reads apart.
    """
    return ranges.repartition(int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def read_range(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on, fewer at its end."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        return file.read_at(size, start)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps.

    It does so once the garbage collector of its driver finds them unused, which
    may be long after a large step has ended. A variable that still holds the frame
    of a step keeps its files.
    """
    for _ in range(2):  # what the first pass lets go of keeps the files until the second
        gc.collect()
        time.sleep(0.5)  # frames are let go of by another thread, a moment later
        spark._jvm.System.gc()
