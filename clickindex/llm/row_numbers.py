"""Numbers that tell the rows of a table apart, whatever its own ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickindex.session import fresh_work_dir


def number_rows(rows: DataFrame) -> DataFrame:
    """``row_id``, unique for each row, and the ``row`` itself as a struct.

    The result is stored, since Spark may number rows differently each time it
    computes them.
    """
    folder = fresh_work_dir(rows.sparkSession, "numbered")
    rows.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
