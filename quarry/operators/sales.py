"""Book sales: normalised tables, revenue reports and data-quality checks.

Source rows are denormalised sales (book, author and sale columns in one row).
Revenue of a row is quantity * price in exact decimal arithmetic, null when
either is null; totals skip null revenues.  Every grouping is a hash
aggregate that combines partially before its shuffle, so a best seller or a
busy month does not concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.latest import latest_per_key
from quarry.functions.money import REVENUE_TYPE, revenue, total_revenue, total_units
from quarry.operators.ordering import in_order

BOOK_COLUMNS = ("book_id", "title", "author_id", "genre", "publish_date")
AUTHOR_COLUMNS = ("author_id", "author_name")
SALE_COLUMNS = ("sale_id", "book_id", "sale_date", "quantity", "price")


def books_dimension(sales: DataFrame) -> DataFrame:
    """Distinct (book_id, title, author_id, genre, publish_date), whole rows compared."""
    return sales.select(*BOOK_COLUMNS).distinct()


def authors_dimension(sales: DataFrame) -> DataFrame:
    """Distinct (author_id, author_name) as typed."""
    return sales.select(*AUTHOR_COLUMNS).distinct()


def sales_fact(sales: DataFrame) -> DataFrame:
    """Every source row's sale columns, repeats kept."""
    return sales.select(*SALE_COLUMNS)


def _totals():
    return [total_units().alias("total_quantity"), total_revenue().alias("total_sales")]


def sales_by_book(sales: DataFrame) -> DataFrame:
    """Units and revenue per book_id."""
    return sales.groupBy("book_id").agg(*_totals())


def sales_by_title(sales: DataFrame) -> DataFrame:
    """Units and revenue per title; books sharing a title add up."""
    return sales.groupBy("title").agg(*_totals())


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Units and revenue per (year, month) of sale; undated sales form one null row."""
    return sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(*_totals())


def sales_by_genre(sales: DataFrame) -> DataFrame:
    """Distinct books, units and revenue per genre as stored."""
    per_book = sales.groupBy("genre", "book_id").agg(
        total_units().alias("q"), F.sum(revenue()).alias("r")
    )
    return per_book.groupBy("genre").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum("q").alias("total_quantity"),
        F.sum("r").cast(REVENUE_TYPE).alias("total_sales"),
    )


def sales_by_author(sales: DataFrame) -> DataFrame:
    """Distinct books, units, revenue and distinct name spellings per author_id.

    Rows are first combined per (author, book, spelling), a partial hash
    aggregate, so the distinct counts run over that much smaller table.
    """
    per = sales.groupBy("author_id", "book_id", "author_name").agg(
        total_units().alias("q"), F.sum(revenue()).alias("r")
    )
    return per.groupBy("author_id").agg(
        F.count_distinct("book_id").alias("books"),
        F.sum("q").alias("total_quantity"),
        F.sum("r").cast(REVENUE_TYPE).alias("total_sales"),
        F.count_distinct("author_name").alias("names"),
    )


def sales_rollup_year_genre(sales: DataFrame) -> DataFrame:
    """Totals per (year, genre), per year and overall, tagged by level.

    ``rollup`` computes all three levels from one partial aggregate;
    ``grouping()`` tells a subtotal's null apart from a null key.
    """
    out = sales.withColumn("year", F.year("sale_date")).rollup("year", "genre").agg(
        *_totals(), F.grouping("year").alias("__gy"), F.grouping("genre").alias("__gg")
    )
    level = (
        F.when(F.col("__gy") == 1, F.lit("all"))
        .when(F.col("__gg") == 1, F.lit("year"))
        .otherwise(F.lit("year_genre"))
    )
    return out.select(level.alias("level"), "year", "genre", "total_quantity", "total_sales")


def top_books_per_month(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` books with most revenue in each month of sale (nulls last, then book_id).

    The window runs after aggregation: one row per (month, book), so a month
    partition is bounded by the catalogue, not by the number of sales.
    """
    per = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "book_id")
        .agg(*_totals())
    )
    w = Window.partitionBy("year", "month").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("book_id").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "month", "rank", "book_id", "total_quantity", "total_sales")
    )


def sales_running_total_by_month(sales: DataFrame) -> DataFrame:
    """Monthly units and revenue with running totals in date order.

    The running window has no partition key on purpose: it runs over the
    monthly totals, one row per calendar month.
    """
    per = sales.where(F.col("sale_date").isNotNull()).groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(
        total_units().alias("total_quantity"),
        F.coalesce(total_revenue(), F.lit(0).cast(REVENUE_TYPE)).alias("total_sales"),
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "year",
        "month",
        "total_quantity",
        F.sum("total_quantity").over(w).alias("running_quantity"),
        "total_sales",
        F.sum("total_sales").over(w).cast("decimal(38,2)").alias("running_sales"),
    )


def sales_month_over_month(sales: DataFrame) -> DataFrame:
    """Revenue of each genre and month against the calendar month before.

    The previous month is found by an equi-join on (genre, month - 1), which
    spreads by key instead of sorting a genre's whole history in one task.
    """
    per = (
        sales.where(F.col("sale_date").isNotNull() & F.col("genre").isNotNull())
        .groupBy("genre", F.trunc("sale_date", "month").alias("month"))
        .agg(F.coalesce(total_revenue(), F.lit(0).cast(REVENUE_TYPE)).alias("sales"))
    )
    prev = per.select(
        F.col("genre").alias("__g"),
        F.add_months("month", 1).alias("__m"),
        F.col("sales").alias("prev_sales"),
    )
    j = per.join(prev, (per["genre"] == prev["__g"]) & (per["month"] == prev["__m"]), "left")
    change = (F.col("sales") - F.col("prev_sales")).cast("decimal(32,2)")
    growth = F.when(F.col("prev_sales") != 0, (F.col("sales") - F.col("prev_sales")).cast("double") / F.col("prev_sales").cast("double"))
    return j.select("genre", "month", "sales", "prev_sales", change.alias("change"), growth.alias("growth"))


def author_name_variants(sales: DataFrame) -> DataFrame:
    """Authors typed with two or more spellings: count, main spelling and its rows."""
    per = (
        sales.where(F.col("author_id").isNotNull() & F.col("author_name").isNotNull())
        .groupBy("author_id", "author_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    out = per.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("__all"),
        F.min(F.struct((-F.col("rows")).alias("r"), F.col("author_name").alias("n"))).alias("__main"),
    )
    return out.where(F.col("spellings") >= 2).select(
        "author_id",
        "spellings",
        F.col("__main.n").alias("main_name"),
        (-F.col("__main.r")).alias("main_rows"),
        (F.col("__all") + F.col("__main.r")).alias("other_rows"),
    )


def book_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Books whose title, author, genre or publish date disagree between rows (null is a value)."""
    attrs = ("title", "author_id", "genre", "publish_date")
    names = ("titles", "authors", "genres", "publish_dates")

    def distinct_with_null(c: str):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    # Combine identical attribute rows first, so the distinct counts run over
    # one row per (book, attribute combination).
    combos = sales.groupBy("book_id", *attrs).agg(F.count(F.lit(1)).alias("__n"))
    out = combos.groupBy("book_id").agg(
        F.sum("__n").alias("rows"),
        *[distinct_with_null(a).cast("bigint").alias(n) for a, n in zip(attrs, names)],
    )
    cond = None
    for n in names:
        c = F.col(n) > 1
        cond = c if cond is None else cond | c
    return out.where(cond).select("book_id", "rows", *names)


def quarantine_reason(sales: DataFrame):
    """First rule a sales row breaks, null when it passes."""
    return (
        F.when(F.col("price").isNull(), F.lit("no_price"))
        .when(F.col("sale_date").isNull(), F.lit("no_date"))
        .when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit("no_quantity"))
    )


def split_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows' sale columns with a ``reason``)."""
    tagged = sales.withColumn("reason", quarantine_reason(sales))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(*SALE_COLUMNS, "reason")
    return good, bad


def exact_duplicates(sales: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with their number of copies."""
    out = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    return out.where(F.col("copies") >= 2).select(*SALE_COLUMNS, "copies")


def sale_id_conflicts(sales: DataFrame) -> DataFrame:
    """Sale ids carrying two or more distinct rows, with quantity range."""
    per_row = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("rows"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    )
    return out.where(F.col("versions") >= 2)


def approx_distinct_books_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct books per month of sale."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("book_id", rsd).alias("books"))
    )


def return_rates(sales: DataFrame) -> DataFrame:
    """Units sold, units returned and the return share per genre."""
    q = F.col("quantity").cast("bigint")
    out = sales.where(F.col("quantity").isNotNull()).groupBy("genre").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0).cast("bigint")).alias("sold"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0).cast("bigint")).alias("returned"),
    )
    return out.withColumn(
        "return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold"))
    )


def merge_sales(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Sales fact keyed by sale_id: the greatest row by (book_id, sale_date, quantity, price)."""
    rows = incoming.select(*SALE_COLUMNS)
    if existing is not None:
        rows = existing.select(*SALE_COLUMNS).unionByName(rows)
    return latest_per_key(rows, ["sale_id"], ["book_id", "sale_date", "quantity", "price"])


def top_authors_by_year(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors (by author_id) with the most revenue in each year of sale.

    Ties go to the smaller author_id; authors with no priced sales rank last.
    The window ranks per-(year, author) totals, one row per author per year.
    """
    per = (
        sales.where(F.col("sale_date").isNotNull() & F.col("author_id").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), "author_id")
        .agg(*_totals())
    )
    w = Window.partitionBy("year").orderBy(F.col("total_sales").desc_nulls_last(), F.col("author_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "author_id", "total_quantity", "total_sales")
    )


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Books by revenue with their running total and its share of all revenue."""
    books = sales_by_book(sales).where("total_sales IS NOT NULL").select("book_id", "total_sales")
    ranked = in_order(books, [F.col("total_sales").desc(), F.col("book_id").asc()], ["total_sales"])
    total = F.lit(sales.agg(total_revenue()).first()[0]).cast("double")
    share = F.when(total != 0, F.col("running_total_sales").cast("double") / total)
    return ranked.select(
        "book_id", F.col("position").cast("bigint").alias("position"), "total_sales",
        F.col("running_total_sales").cast("decimal(38,2)").alias("running_sales"), share.alias("running_share"),
    )


def usual_values(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per ``key`` with the non-null value that most of its rows have, column by column.

    Ties go to the smallest value; a column without any value is null.  Rows are
    counted per value before they are brought together by key, so a best seller
    is no burden.
    """
    only = lambda i: F.struct(F.lit(i).alias("_i"), *[(F.col(c) if c == columns[i] else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns])
    values = rows.select(key, F.inline(F.array(*[only(i) for i in range(len(columns))])))
    counts = values.groupBy(key, "_i", *columns).agg(F.count("*").alias("_n"))
    best = lambda i, c: F.min(F.when((F.col("_i") == i) & F.col(c).isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col(c).alias("v"))))["v"]
    return counts.groupBy(key).agg(*[best(i, c).alias(c) for i, c in enumerate(columns)])


def star_schema(sales: DataFrame) -> dict[str, DataFrame]:
    """Sales, and books and authors with one row per id."""
    return {
        "books": usual_values(sales, "book_id", BOOK_COLUMNS[1:]),
        "authors": usual_values(sales.where("author_id IS NOT NULL"), "author_id", AUTHOR_COLUMNS[1:]),
        "sales": sales_fact(sales),
    }


def star_join(tables: dict[str, DataFrame]) -> DataFrame:
    """Every sale with its book's and author's attributes."""
    joined = tables["sales"].join(tables["books"], "book_id", "left").join(tables["authors"], "author_id", "left")
    return joined.select("sale_id", "book_id", "title", "author_id", "author_name", "genre", "publish_date", "sale_date", "quantity", "price")
