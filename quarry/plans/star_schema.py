"""Book sales as a star schema that is published only when it is sound."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sales import star_join, star_schema
from quarry.sources.versions import Versions


def read_star_schema(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables: books, authors and sales."""
    return {name: spark.read.parquet(f"{root}/{path}") for name, path in Versions(spark, root).current().items()}


def check_star_schema(tables: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` if an id is not unique or a sale has no book."""
    for name, key in (("books", "book_id"), ("authors", "author_id")):
        repeated = tables[name].groupBy(key).agg(F.count("*").alias("n")).where("n > 1").count()
        if repeated:
            raise ValueError(f"{name}: {repeated} values of {key} have several rows")
    lost = tables["sales"].join(tables["books"], "book_id", "left_anti").count()
    if lost:
        raise ValueError(f"{lost} sales have no book")


def publish_star_schema(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the tables, check them as written and let them replace the earlier ones, all at once.

    When a check fails, the earlier tables stay the published ones.
    """
    spark = tables["sales"].sparkSession
    load = uuid.uuid4().hex
    for name, df in tables.items():
        df.write.parquet(f"{root}/{load}/{name}")
    check_star_schema({name: spark.read.parquet(f"{root}/{load}/{name}") for name in tables})
    Versions(spark, root).publish({name: f"{load}/{name}" for name in tables})
    return read_star_schema(spark, root)


def sales_star_schema_job(sales: DataFrame, root: str) -> DataFrame:
    """Publish the star schema of flat sales under ``root`` and join it back, one row per sale."""
    return star_join(publish_star_schema(star_schema(sales), root))
