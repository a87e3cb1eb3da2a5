"""Hand-made sales rows: dimensions, totals and quality checks."""

import datetime as dt
from decimal import Decimal

import pytest

from quarry.operators import sales as S

D = Decimal


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def tuples_of(items):
    return sorted(items, key=str)


def test_incremental_merge_laws(spark, odd):
    from pyspark.sql import functions as F

    from quarry.plans.loads import sales_fact_table, sales_incremental_merge
    from quarry.reports.sales import book_sales
    from quarry.sources.tables import new_work_dir

    src = book_sales(spark, odd)
    root = new_work_dir(spark, "merge-laws")
    by_month = sorted(sales_incremental_merge(spark, src, root).collect())
    # Rerunning every load changes nothing.
    assert sorted(sales_incremental_merge(spark, src, root).collect()) == by_month
    # One load of everything gives the same table as loads split by month.
    table = sales_fact_table(spark, new_work_dir(spark, "merge-once"))
    table.upsert(src.select(*S.SALE_COLUMNS), "all")
    assert sorted(table.read().collect()) == by_month
    # Split by year instead, loaded newest first.
    table = sales_fact_table(spark, new_work_dir(spark, "merge-years"))
    for y in (2024, 2023, 2022):
        table.upsert(src.where(F.year("sale_date") == y).select(*S.SALE_COLUMNS), f"year_{y}")
    table.upsert(src.where(F.col("sale_date").isNull()).select(*S.SALE_COLUMNS), "undated")
    assert sorted(table.read().collect()) == by_month
