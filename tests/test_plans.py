"""Physical plans: top-k without a full sort, no Python in the core reports, pruned scans."""

import re

import pytest

from quarry.functions.logline import distinct_lines
from quarry.reports import air, logs, sales, sensors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [logs.log_top_url, logs.log_top_404_url, logs.log_top_clients])
def test_top_k_is_a_take_ordered(spark, sf001, query):
    assert "TakeOrderedAndProject" in plan(query(spark, sf001))


CORE = [
    air.avg_no2_by_station, air.max_o3_by_date, air.count_by_station, air.no2_rolling_24h_mean,
    air.o3_daily_max_8h_mean, air.no2_gap_fill, sensors.sensor_summary, sensors.sensor_dedup,
    sensors.sensor_outage_intervals, logs.access_log_parse, logs.log_client_sessions,
    logs.log_requests_by_hour, sales.sales_by_month, sales.sales_rollup_year_genre,
    sales.top_books_per_month, sales.sales_month_over_month, air.station_diurnal_no2_profile,
    sales.sales_top_authors_by_year, sales.book_attribute_conflicts, sales.sales_by_author,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_core_reports_stay_in_the_jvm(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert not any(node in p for node in PYTHON_NODES), p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(sales.sales_by_month(spark, sf001))
    assert "ReadSchema: struct<sale_date:date,quantity:int,price:decimal(10,2)>" in p
    p = plan(logs.log_resent_lines(spark, sf001))
    assert "ReadSchema: struct<log_file:string,line_no:bigint>" in p


def test_top_books_limits_before_the_shuffle(spark, sf001):
    p = plan(sales.top_books_per_month(spark, sf001))
    assert "WindowGroupLimit" in p


def sends_text(df) -> bool:
    """Whether an aggregate right below an exchange packs the whole ``line``."""
    lines = plan(df).splitlines()
    sent = [below for at, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in at]
    assert sent
    return any(re.search(r"\bline#", below) for below in sent)


def test_late_lines_shuffle_no_text(spark, sf001):
    assert sends_text(distinct_lines(logs.lines(spark, sf001), "line"))
    assert not sends_text(logs.log_late_lines(spark, sf001))


def test_client_sessions_need_few_shuffles(spark, sf001):
    # As for large tables: no side of a join is sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = plan(logs.log_client_sessions(spark, sf001)).count("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles <= 8
