"""Reports over the ``book_sales`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import sales as S
from quarry.plans.loads import sales_incremental_merge as merge_loads
from quarry.plans.loads import write_quarantine
from quarry.plans.star_schema import sales_star_schema_job as publish_and_join
from quarry.sources.tables import new_work_dir, read_table


def book_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_sales")


_REV = "CAST(sum(quantity * price) AS DECIMAL(31,2))"

SALES_FACT_SQL = "SELECT sale_id, book_id, sale_date, quantity, price FROM book_sales"


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Sale columns of every source row."""
    return S.sales_fact(book_sales(spark, folder))


BOOKS_DIMENSION_SQL = "SELECT DISTINCT book_id, title, author_id, genre, publish_date FROM book_sales"


def books_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct book rows."""
    return S.books_dimension(book_sales(spark, folder))


AUTHORS_DIMENSION_SQL = "SELECT DISTINCT author_id, author_name FROM book_sales"


def authors_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct author rows as typed."""
    return S.authors_dimension(book_sales(spark, folder))


SALES_BY_BOOK_SQL = f"SELECT book_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales FROM book_sales GROUP BY book_id"


def sales_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per book."""
    return S.sales_by_book(book_sales(spark, folder))


SALES_BY_TITLE_SQL = f"SELECT title, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales FROM book_sales GROUP BY title"


def sales_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per title."""
    return S.sales_by_title(book_sales(spark, folder))


SALES_BY_MONTH_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales
FROM book_sales GROUP BY 1, 2
"""


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per calendar month of sale."""
    return S.sales_by_month(book_sales(spark, folder))


SALES_BY_GENRE_SQL = f"""
SELECT genre, count(DISTINCT book_id) AS books, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales
FROM book_sales GROUP BY genre
"""


def sales_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Books, units and revenue per genre."""
    return S.sales_by_genre(book_sales(spark, folder))


SALES_BY_AUTHOR_SQL = f"""
SELECT author_id, count(DISTINCT book_id) AS books, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales,
       count(DISTINCT author_name) AS names
FROM book_sales GROUP BY author_id
"""


def sales_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Books, units, revenue and name spellings per author id."""
    return S.sales_by_author(book_sales(spark, folder))


SALES_ROLLUP_YEAR_GENRE_SQL = f"""
SELECT CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(genre) = 1 THEN 'year' ELSE 'year_genre' END AS level,
       year, genre, CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, * EXCLUDE (sale_date) FROM book_sales)
GROUP BY ROLLUP (year, genre)
"""


def sales_rollup_year_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units by year and genre with subtotals."""
    return S.sales_rollup_year_genre(book_sales(spark, folder))


TOP_BOOKS_PER_MONTH_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, book_id, total_quantity, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC NULLS LAST, book_id) AS rank
  FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, book_id,
               CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales
        FROM book_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 3
"""


def top_books_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Three best-selling books by revenue in each month."""
    return S.top_books_per_month(book_sales(spark, folder))


SALES_RUNNING_TOTAL_BY_MONTH_SQL = f"""
SELECT year, month, total_quantity,
       CAST(sum(total_quantity) OVER (ORDER BY year, month) AS BIGINT) AS running_quantity,
       total_sales, CAST(sum(total_sales) OVER (ORDER BY year, month) AS DECIMAL(38,2)) AS running_sales
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, coalesce({_REV}, 0) AS total_sales
      FROM book_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2)
"""


def sales_running_total_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with running totals."""
    return S.sales_running_total_by_month(book_sales(spark, folder))


SALES_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (
  SELECT genre, CAST(date_trunc('month', sale_date) AS DATE) AS month, coalesce({_REV}, 0) AS sales
  FROM book_sales WHERE sale_date IS NOT NULL AND genre IS NOT NULL GROUP BY 1, 2)
SELECT a.genre, a.month, a.sales, b.sales AS prev_sales, CAST(a.sales - b.sales AS DECIMAL(32,2)) AS change,
       CASE WHEN b.sales <> 0 THEN CAST(a.sales - b.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.genre = b.genre AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def sales_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Genre revenue change from the previous calendar month."""
    return S.sales_month_over_month(book_sales(spark, folder))


AUTHOR_NAME_VARIANTS_SQL = """
WITH s AS (SELECT author_id, author_name, count(*) AS rows FROM book_sales
           WHERE author_id IS NOT NULL AND author_name IS NOT NULL GROUP BY 1, 2)
SELECT author_id, count(*) AS spellings, arg_min(author_name, (-rows, author_name)) AS main_name,
       max(rows) AS main_rows, CAST(sum(rows) - max(rows) AS BIGINT) AS other_rows
FROM s GROUP BY author_id HAVING count(*) >= 2
"""


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Authors typed with several spellings."""
    return S.author_name_variants(book_sales(spark, folder))


BOOK_ATTRIBUTE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT book_id, count(*) AS rows,
    count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS titles,
    count(DISTINCT author_id) + max(CASE WHEN author_id IS NULL THEN 1 ELSE 0 END) AS authors,
    count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS genres,
    count(DISTINCT publish_date) + max(CASE WHEN publish_date IS NULL THEN 1 ELSE 0 END) AS publish_dates
  FROM book_sales GROUP BY book_id)
WHERE titles > 1 OR authors > 1 OR genres > 1 OR publish_dates > 1
"""


def book_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose attributes disagree between rows."""
    return S.book_attribute_conflicts(book_sales(spark, folder))


SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT sale_id, book_id, sale_date, quantity, price,
    CASE WHEN price IS NULL THEN 'no_price' WHEN sale_date IS NULL THEN 'no_date'
         WHEN quantity IS NULL OR quantity = 0 THEN 'no_quantity' END AS reason
  FROM book_sales) WHERE reason IS NOT NULL
"""


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows unusable for revenue or dating, with the first rule broken, as written to the quarantine table."""
    bad = S.split_sales(book_sales(spark, folder))[1]
    return write_quarantine(bad, new_work_dir(spark, "sales-quarantine"))


SALES_EXACT_DUPLICATES_SQL = """
SELECT sale_id, book_id, sale_date, quantity, price, copies FROM (
  SELECT sale_id, book_id, title, author_id, author_name, genre, publish_date, sale_date, quantity, price,
         count(*) AS copies
  FROM book_sales
  GROUP BY sale_id, book_id, title, author_id, author_name, genre, publish_date, sale_date, quantity, price)
WHERE copies >= 2
"""


def sales_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entered more than once with identical content."""
    return S.exact_duplicates(book_sales(spark, folder))


SALES_ID_CONFLICTS_SQL = """
SELECT sale_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM (SELECT sale_id, book_id, title, author_id, author_name, genre, publish_date, sale_date, quantity, price,
             count(*) AS n FROM book_sales
      GROUP BY sale_id, book_id, title, author_id, author_name, genre, publish_date, sale_date, quantity, price)
GROUP BY sale_id HAVING count(*) >= 2
"""


def sales_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids with rows of different content."""
    return S.sale_id_conflicts(book_sales(spark, folder))


def sales_approx_distinct_books_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct books per month of sale."""
    return S.approx_distinct_books_by_month(book_sales(spark, folder))


SALES_RETURN_RATES_SQL = """
SELECT genre, CAST(coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT) AS returned,
       CASE WHEN coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) <> 0
            THEN coalesce(sum(CASE WHEN quantity < 0 THEN -quantity END), 0)
                 / sum(CASE WHEN quantity > 0 THEN quantity END) END AS return_rate
FROM book_sales WHERE quantity IS NOT NULL GROUP BY genre
"""


def sales_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of units returned per genre."""
    return S.return_rates(book_sales(spark, folder))


SALES_INCREMENTAL_MERGE_SQL = """
SELECT sale_id, book_id, sale_date, quantity, price FROM book_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY book_id DESC NULLS LAST, sale_date DESC NULLS LAST,
                           quantity DESC NULLS LAST, price DESC NULLS LAST) = 1
"""


def sales_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge sales month by month into a fact table keyed by sale_id and read it back."""
    return merge_loads(spark, book_sales(spark, folder), new_work_dir(spark, "sales-fact"))


SALES_TOP_AUTHORS_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, author_id, total_quantity, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_sales DESC NULLS LAST, author_id) AS rank
  FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, author_id,
               CAST(sum(quantity) AS BIGINT) AS total_quantity, {_REV} AS total_sales
        FROM book_sales WHERE sale_date IS NOT NULL AND author_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def sales_top_authors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The five authors with the most revenue in each year of sale."""
    return S.top_authors_by_year(book_sales(spark, folder))


BOOK_REVENUE_CONCENTRATION_SQL = f"""
WITH books AS (SELECT book_id, {_REV} AS total_sales FROM book_sales GROUP BY book_id HAVING total_sales IS NOT NULL),
ranked AS (
  SELECT book_id, row_number() OVER w AS position, total_sales, CAST(sum(total_sales) OVER w AS DECIMAL(38,2)) AS running_sales
  FROM books WINDOW w AS (ORDER BY total_sales DESC, book_id ROWS UNBOUNDED PRECEDING))
SELECT *, CAST(running_sales AS DOUBLE) / nullif(CAST((SELECT sum(total_sales) FROM books) AS DOUBLE), 0) AS running_share FROM ranked
"""


def book_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Books by revenue with their running share of the total."""
    return S.revenue_concentration(book_sales(spark, folder))


def _usual(key: str, column: str) -> str:
    return f"""(SELECT {key}, {column} FROM (SELECT {key}, {column}, count(*) AS n FROM book_sales WHERE {column} IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY n DESC, {column}) = 1)"""


SALES_STAR_SCHEMA_JOB_SQL = f"""
SELECT s.sale_id, s.book_id, t.title, a.author_id, n.author_name, g.genre, p.publish_date, s.sale_date, s.quantity, s.price
FROM book_sales s
LEFT JOIN {_usual("book_id", "title")} t ON t.book_id = s.book_id
LEFT JOIN {_usual("book_id", "author_id")} a ON a.book_id = s.book_id
LEFT JOIN {_usual("book_id", "genre")} g ON g.book_id = s.book_id
LEFT JOIN {_usual("book_id", "publish_date")} p ON p.book_id = s.book_id
LEFT JOIN {_usual("author_id", "author_name")} n ON n.author_id = a.author_id
"""


def sales_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the usual attributes of its book and author, joined from the published tables."""
    return publish_and_join(book_sales(spark, folder), new_work_dir(spark, "star-schema"))
