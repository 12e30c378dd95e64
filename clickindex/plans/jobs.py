"""File-to-file jobs: raw text in, ``key<TAB>value`` text out.

Each job takes its input paths and one output path, and refuses to write
into an output folder that already exists.

* ``run_click_rate``: impression and click log files -> ``label<TAB>rate``
  per placement, ordered by label.
* ``run_inverted_index``: a folder of text files -> ``token<TAB>names``,
  one base file name per occurrence, ordered by token.
* ``run_offset_keyed_lines``: text files -> ``byte_offset<TAB>line`` for
  every line, ordered by offset then line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.functions.text import line_tokens
from clickindex.operators import adevents as ae
from clickindex.operators import corpus as C
from clickindex.sources.sinks import write_kv_text
from clickindex.sources.textfiles import read_corpus, read_lines_with_offset, read_log_lines


def run_click_rate(spark: SparkSession, impressions_path: str, clicks_path: str, output_path: str) -> DataFrame:
    """Attribute clicks to impressions across two log inputs and write the rate report.

    Either input may hold either kind of line; every physical line counts.
    Returns the report that was written.
    """
    lines = read_log_lines(spark, "first", impressions_path).unionByName(read_log_lines(spark, "second", clicks_path))
    cols = ["impression_id", "referrer", "ad_id", "is_impression", "parse_status"]
    events = ae.parsed_once(ae.parse_ad_events(lines).select(*cols))
    report = ae.with_report_text(ae.placement_counts(ae.attribute_clicks(events)))
    order = ["label", F.col("referrer").asc_nulls_first(), F.col("ad_id").asc_nulls_first()]
    write_kv_text(report, "label", "rate_text", output_path, order)
    return report


def run_inverted_index(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Index the text files under ``input_path`` and write ``token<TAB>postings``.

    Returns the index that was written.
    """
    lines = read_corpus(spark, input_path)
    occurrences = lines.select("file_name", F.explode(line_tokens("line")).alias("token"))
    index = C.posting_lists(C.posting_counts(occurrences))
    write_kv_text(index.orderBy("token"), "token", "postings_text", output_path)
    return index


def run_offset_keyed_lines(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write every line of the files under ``input_path`` keyed by its byte offset.

    Returns the rows that were written.
    """
    lines = read_lines_with_offset(spark, input_path).select("byte_offset", "line")
    ordered = lines.orderBy("byte_offset", "line")
    write_kv_text(ordered, "byte_offset", "line", output_path)
    return lines
