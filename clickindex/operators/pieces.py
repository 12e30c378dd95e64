"""Lines of files that come in pieces, however large a file is and wherever it is cut.

A file is its pieces in order, with nothing between them. What a line needs to know
about earlier pieces are three figures: where its piece starts, how the text before
it ended, and where the line that is still open began. A prefix scan over narrow rows
finds them, first within runs of pieces and then over the runs, so no task needs a
whole file. Pieces are then split into lines on their own, and only lines that were
cut are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickindex.functions.text import BYTE_ORDER_MARK
from clickindex.operators.corpus import file_lines

#: Numbers of consecutive pieces that are scanned in one task.
RUN = 1 << 12


def _figures(text: Column) -> list[Column]:
    """Bytes of a piece, its last character, and the byte after its last line end (null without one)."""
    size = F.octet_length(text).cast("bigint")
    ends = F.translate(text, "\r", "\n")
    open_bytes = F.octet_length(F.substring_index(ends, "\n", -1))
    return [
        size.alias("size"),
        F.when(size > 0, F.substring(text, -1, 1)).alias("last"),
        F.when(F.contains(ends, F.lit("\n")), size - open_bytes).alias("break"),
    ]


def _scanned(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds ``start``, ``ended`` and ``opened``: bytes, last character and last line end of all earlier rows of a group."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    rows = rows.withColumn("ended", F.last("last", ignorenulls=True).over(earlier))
    return rows.withColumn("opened", F.max(F.col("start") + F.col("break")).over(earlier))


def piece_places(pieces: DataFrame, run: int = RUN) -> DataFrame:
    """``file, piece_id, start, ended, opened`` for pieces ``file, piece_id, text``.

    ``start`` is the piece's place in its file; ``ended`` the last character before
    it, null at the start of the file; ``opened`` where the line begins that goes on
    in this piece.
    """
    sized = pieces.select("file", "piece_id", F.floor(F.col("piece_id") / run).alias("run"), *_figures(F.col("text")))
    inside = _scanned(sized, ["file", "run"], "piece_id")
    totals = inside.groupBy("file", "run").agg(
        F.sum("size").alias("size"),
        F.max(F.when(F.col("last").isNotNull(), F.struct("piece_id", "last")))["last"].alias("last"),
        F.max(F.col("start") + F.col("break")).alias("break"),
    )
    before = _scanned(totals, ["file"], "run").select(
        "file", "run", F.col("start").alias("run_start"), F.col("ended").alias("run_ended"), F.col("opened").alias("run_opened")
    )
    return inside.join(before, ["file", "run"]).select(
        "file",
        "piece_id",
        (F.col("run_start") + F.col("start")).alias("start"),
        F.coalesce("ended", "run_ended").alias("ended"),
        F.coalesce(F.col("run_start") + F.col("opened"), F.col("run_opened"), F.lit(0)).alias("opened"),
    )


def lines_of_pieces(pieces: DataFrame, run: int = RUN) -> DataFrame:
    """``file, byte_offset, line`` for every line of files that come as ``file, piece_id, text``.

    Pieces follow each other by ascending ``piece_id``, unique in all files. Lines end at LF,
    CRLF or a lone CR, also where a CRLF is cut in two. A byte-order mark at the
    start of a file is left out of its first line but counts in offsets; a file of
    nothing else has no lines. Empty and null texts add nothing.
    """
    filled = pieces.where("text <> ''")
    placed = filled.join(piece_places(filled, run).drop("file"), "piece_id")
    # The second half of a CRLF that was cut belongs to a line end that is already known.
    half = (F.col("ended") == "\r") & F.startswith("text", F.lit("\n"))
    body = F.when(half, F.substr("text", F.lit(2))).otherwise(F.col("text"))
    placed = placed.select(
        "file",
        (F.col("start") + half.cast("int")).alias("start"),
        (F.col("ended").isNotNull() & ~F.col("ended").isin("\r", "\n")).alias("goes_on"),
        "opened",
        body.alias("text"),
        F.octet_length(body).alias("size"),
        F.substring(body, -1, 1).isin("\r", "\n").alias("closed"),
        (F.col("ended").isNull() & F.startswith("text", F.lit(BYTE_ORDER_MARK))).alias("marked"),
    ).withColumns({"start": F.coalesce("start", F.lit(0)), "bom": F.col("marked")})
    lines = file_lines(placed, ["file", "start", "goes_on", "opened", "size", "closed", "marked"], text="text", bom="bom")
    first = F.col("line_no") == 1
    end = F.col("byte_offset") + F.octet_length("line") + F.when(first & F.col("marked"), 3).otherwise(0)
    lines = lines.select(
        "file",
        (F.col("start") + F.col("byte_offset")).alias("place"),
        "line",
        (first & F.col("goes_on")).alias("goes_on"),
        "opened",
        (~F.col("closed") & (end == F.col("size"))).alias("stays_open"),
    )
    whole = lines.where("not goes_on and not stays_open").select("file", F.col("place").alias("byte_offset"), "line")
    cut = lines.where("goes_on or stays_open").select(
        "file", F.when(F.col("goes_on"), F.col("opened")).otherwise(F.col("place")).alias("byte_offset"), "place", "line"
    )
    joined = cut.groupBy("file", "byte_offset").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "").alias("line")
    )
    return whole.unionByName(joined)
