"""Count the tokens of each document in flat token files.

Training data is often kept as files of bare token ids, document after document,
with a separator id at the end of each and no index. The files are cut into
blocks, each block is searched for separators with numpy, and a running total over
the blocks of a file says where the document that is open at a block's start began
and how many came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickindex.llm.storage import read_range, spread_ranges
from clickindex.session import fresh_work_dir

#: Tokens searched at once.
BLOCK_TOKENS = 1 << 22


def token_documents(
    spark: SparkSession, folder: str, separator: int, dtype: str = "uint16", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``file``, ``number`` (from 0), ``start`` and ``n_tokens`` of every document in the ``*.bin`` files of a folder.

    The separator itself is not counted. Tokens after the last separator of a
    file form a document of their own; an empty file has none.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    first = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_tokens * width).cast("bigint")))
    blocks = files.where("length > 0").select("path", (F.col("length") / width).cast("bigint").alias("tokens"), first.alias("first"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(read_range(row["path"], row["first"], block_tokens * width), dtype)
                begin = row["first"] // width
                ends = np.flatnonzero(ids == separator) + begin
                if begin + len(ids) == row["tokens"] and ids[-1] != separator:
                    ends = np.append(ends, row["tokens"])
                yield pa.RecordBatch.from_pydict(
                    {"path": [row["path"]], "first": pa.array([begin], pa.int64()), "ends": pa.array([ends], pa.list_(pa.int64()))}
                )

    found = fresh_work_dir(spark, "separators")
    spread_ranges(blocks, "path", "first").mapInArrow(search, "path string, first bigint, ends array<bigint>").write.parquet(found)
    table = spark.read.parquet(found)
    # One small row for each block is enough to carry figures from block to block.
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = table.select("path", "first", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last")).select(
        "path",
        "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
    )
    ends = table.join(carried, ["path", "first"]).select("path", "before", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return ends.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        (F.col("before") + F.col("i")).alias("number"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
    )
