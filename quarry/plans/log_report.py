"""Access-log report job: text lines -> parsed requests -> six reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logline import parsed_requests, requests_only
from quarry.operators import logs
from quarry.sources.files import read_text_lines


def stacked_reports(reqs: DataFrame) -> DataFrame:
    """The six reports as rows of (report, item, value)."""
    nothing = F.lit(None).cast("string")
    return (
        logs.unique_ips(reqs).select(F.lit("unique_ips").alias("report"), F.col("ip").alias("item"), F.lit(None).cast("bigint").alias("value"))
        .unionByName(logs.ok_count_by_url(reqs).select(F.lit("ok_count_by_url").alias("report"), F.col("url").alias("item"), F.col("count").alias("value")))
        .unionByName(logs.client_error_count(reqs).select(F.lit("client_errors").alias("report"), nothing.alias("item"), F.col("count").alias("value")))
        .unionByName(logs.large_response_count(reqs).select(F.lit("large_responses").alias("report"), nothing.alias("item"), F.col("count").alias("value")))
        .unionByName(logs.top_url(reqs).select(F.lit("top_url").alias("report"), F.col("url").alias("item"), F.col("count").alias("value")))
        .unionByName(logs.top_url(reqs, status=404).select(F.lit("top_404_url").alias("report"), F.col("url").alias("item"), F.col("count").alias("value")))
    )


def access_log_report_job(spark: SparkSession, log_path: str, out_path: str) -> tuple[DataFrame, int]:
    """Parse the log once, write the six stacked reports to ``out_path``; return them and the rejected-line count.

    The parsed requests are persisted so the six reports and the rejected count
    read them once, and released after the single write.
    """
    lines = read_text_lines(spark, log_path).withColumnRenamed("value", "line")
    parsed = requests_only(lines, "line").select("ip", "url", "status", "bytes")
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stacked_reports(parsed).write.mode("errorifexists").parquet(out_path)
        total = lines.count()
        rejected = total - parsed.count()
    finally:
        parsed.unpersist()
    return spark.read.parquet(out_path), rejected


def read_shipped_lines(spark: SparkSession, path: str) -> DataFrame:
    """The collector's text files as log_file, line_no, received_at and line.

    Each text line holds these four, separated by tabs, the time of receipt in
    microseconds since 1970.
    """
    field = F.split("value", "\t", 4)
    return spark.read.text(path, lineSep="\n").select(
        field[0].alias("log_file"), field[1].cast("bigint").alias("line_no"),
        F.timestamp_micros(field[2].cast("bigint")).alias("received_at"), field[3].alias("line"),
    )


def parse_access_log(spark: SparkSession, log_path: str, out_path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the requests among the collector's lines to ``out_path``; return them and the counts.

    The counts are ``lines``, each copy counted once, and those ``dropped`` because
    they are no requests.  They are taken while the requests are written.
    """
    tally = Observation("lines")
    parsed_requests(read_shipped_lines(spark, log_path), tally=tally).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path), tally.get
