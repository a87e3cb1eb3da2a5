"""Reports and jobs on a few made-up rows whose results were worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quarry.operators.ordering import in_order
from quarry.plans.star_schema import  sales_star_schema_job
from quarry.reports import logs as log_reports
from quarry.sources.tables import read_table

UTC = dt.timezone.utc
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
MARCH, APRIL = dt.date(2024, 3, 1), dt.date(2024, 4, 1)


def reading(key, station, day, no2, batch, o3=None):
    t = dt.datetime(day.year, day.month, day.day, 5, tzinfo=UTC)
    return (key, station, day, t, no2, o3, None, None, None, batch, t + dt.timedelta(days=batch))


def sale(key, book, quantity, price, title="T", author=1, name="N", genre="g", published=None):
    return (key, book, title, author, name, genre, published, None, quantity, None if price is None else Decimal(price))


def test_order_over_many_ranges(spark):
    numbers = spark.range(5000).selectExpr("id * 7919 % 5000 AS n")
    found = in_order(numbers, [F.col("n").desc()], ["n"]).orderBy("position").collect()
    total = 0
    for i, row in enumerate(found):
        total += 4999 - i
        assert (row["n"], row["position"], row["running_n"]) == (4999 - i, i + 1, total)


def log_line(client, minute, url, status=200, ending="", day=2):
    return f'{client} - - [{day:02}/Mar/2024:10:{minute:02}:00 +0000] "GET {url} HTTP/1.1" {status} 5{ending}'


def test_counting_errors_shuffles_neither_client_nor_url(spark, sf001):
    plan = log_reports.log_client_error_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.split("\n") if "partial_min_by" in line]
    assert shuffled and not any("(ip#" in line or "(url#" in line for line in shuffled)
