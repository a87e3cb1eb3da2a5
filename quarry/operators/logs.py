"""Web access-log reports.

Input is the collector's table of raw lines (log_file, line_no, received_at,
line).  A line is identified by (log_file, line_no); copies sent again count
once.  ``quarry.functions.logline`` parses lines inside the JVM; the reports
here are hash aggregates over the parsed requests, which combine partially
before each shuffle, so one client sending a large share of all lines does not
overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logline import (
    REFERRER_PATTERN,
    REQUEST_PATTERN,
    distinct_lines,
    first_bracket,
    is_request,
    method,
    parsed_requests,
    referred_request,
    stamp_time,
    with_request,
)
from quarry.functions.timeparts import utc_date, utc_hour
from quarry.operators.graph import pagerank
from quarry.operators.sketches import heavy_hitters
from quarry.operators.windows import next_events, sessions


def requests(lines: DataFrame, *, with_time: bool = False) -> DataFrame:
    """Parsed requests: log_file, line_no, ip, url, status, bytes (and event_time)."""
    return parsed_requests(lines, with_time=with_time)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Distinct (log_file, line_no) whose line is not a request, with the line as stored."""
    # Only the text of rejected lines is shuffled.
    rejected = ~is_request("line")
    flat = lines.select("log_file", "line_no", "received_at", rejected.alias("rejected"), F.when(rejected, F.col("line")).alias("line"))
    return distinct_lines(flat, "rejected", "line").where("rejected").select("log_file", "line_no", "line")


def unique_ips(reqs: DataFrame) -> DataFrame:
    """Distinct clients."""
    return reqs.select("ip").distinct()


def ok_count_by_url(reqs: DataFrame) -> DataFrame:
    """Status-200 requests per URL; URLs with none are absent."""
    return reqs.where(F.col("status") == 200).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def client_error_count(reqs: DataFrame) -> DataFrame:
    """One row: requests with a status from 400 to 499."""
    return reqs.agg(F.count_if(F.col("status").between(400, 499)).alias("count"))


def large_response_count(reqs: DataFrame, threshold: int = 5000) -> DataFrame:
    """One row: requests whose size is strictly above ``threshold`` bytes."""
    return reqs.agg(F.count_if(F.col("bytes") > F.lit(threshold)).alias("count"))


def top_url(reqs: DataFrame, status: int | None = None) -> DataFrame:
    """The URL with most requests (of one status, if given); ties to the smallest URL.

    At most one row, none on empty input.  ``orderBy().limit(1)`` plans as a
    top-k (TakeOrderedAndProject): each task keeps its best row, no sort.
    """
    src = reqs if status is None else reqs.where(F.col("status") == status)
    counts = src.groupBy("url").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("url").asc()).limit(1)


def bytes_by_url(reqs: DataFrame) -> DataFrame:
    """Requests, total bytes and largest response per URL."""
    return reqs.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("max_bytes"),
    )


def error_rate_by_url(reqs: DataFrame) -> DataFrame:
    """Requests, 4xx, 5xx and the error share per URL."""
    out = reqs.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    return out.withColumn(
        "error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    )


def status_class_counts(reqs: DataFrame) -> DataFrame:
    """Requests and bytes per status class such as '2xx'."""
    cls = F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    return reqs.groupBy(cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )


def distinct_clients_per_url(reqs: DataFrame) -> DataFrame:
    """Requests and exact distinct clients per URL.

    Counted in two aggregates, (url, ip) then url, instead of a distinct
    aggregate, so a busy URL's clients are spread over tasks by ip.
    """
    pairs = reqs.groupBy("url", "ip").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("url").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"))


def approx_distinct_clients(reqs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog++ estimate of distinct clients per URL."""
    return reqs.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).alias("clients"),
    )


def top_clients(reqs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most requests (ties by client), with request and byte totals."""
    per = reqs.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    top = per.orderBy(F.col("requests").desc(), F.col("ip").asc()).limit(k)
    # The window runs over at most k rows after the top-k.
    w = Window.orderBy(F.col("requests").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).alias("rank"), "ip", "requests", "bytes")


def requests_by_hour(reqs_with_time: DataFrame) -> DataFrame:
    """Requests, distinct clients and bytes per UTC hour of the written time."""
    timed = reqs_with_time.where(F.col("event_time").isNotNull()).withColumn(
        "hour", utc_hour("event_time")
    )
    per_client = timed.groupBy("hour", "ip").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")
    )
    return per_client.groupBy("hour").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("clients"), F.sum("b").alias("bytes")
    )


def response_size_quantiles(reqs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: n and approximate p50, p95, p99 of response size."""
    out = reqs.where(F.col("bytes").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return out.select(
        "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def method_counts(lines: DataFrame) -> DataFrame:
    """Distinct lines per request method as written, unparsed methods included."""
    firsts = lines.select("log_file", "line_no", method("line").alias("method")).where(
        F.col("method").isNotNull()
    )
    per_line = firsts.groupBy("log_file", "line_no").agg(F.min("method").alias("method"))
    return per_line.groupBy("method").agg(F.count(F.lit(1)).alias("lines"))


def late_lines(lines: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Lines first received more than ``limit_seconds`` after the time written in them."""
    stamped = lines.select("log_file", "line_no", "received_at", stamp_time(first_bracket("line")).alias("logged_at"))
    timed = stamped.groupBy("log_file", "line_no").agg(
        F.min("received_at").alias("first_received"), F.min_by("logged_at", "received_at").alias("logged_at")
    ).where(F.col("logged_at").isNotNull())
    delay = F.floor(
        (F.unix_micros("first_received") - F.unix_micros("logged_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return (
        timed.withColumn("delay_seconds", delay)
        .where(F.unix_micros("first_received") - F.unix_micros("logged_at") > F.lit(limit_seconds * 1_000_000))
        .select("log_file", "line_no", "logged_at", "first_received", "delay_seconds")
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """Per log file: rows received, distinct lines, re-sent rows and missing line numbers."""
    per_line = lines.groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    out = per_line.groupBy("log_file").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line_no"),
    )
    return out.select(
        "log_file",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("resent"),
        "max_line_no",
        (F.col("max_line_no") - F.col("lines")).alias("missing"),
    )


def client_sessions(reqs_with_time: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per client: a new one starts after more than ``gap_seconds`` of inactivity."""
    timed = reqs_with_time.where(F.col("event_time").isNotNull())
    tagged = sessions(timed.select("ip", "url", "event_time"), ["ip"], "event_time", gap_seconds=gap_seconds, chunk_seconds=gap_seconds)
    per_url = tagged.groupBy("ip", "session_start", "url").agg(F.count("*").alias("n"), F.max("event_time").alias("last"))
    return per_url.groupBy("ip", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n").alias("requests"),
        F.count("url").alias("urls"),
    )


def url_heavy_hitters(reqs: DataFrame, share: float = 0.01) -> DataFrame:
    """URLs with at least ``share`` of all parsed requests and their estimated counts (Misra-Gries)."""
    return heavy_hitters(reqs.select("url"), "url", share=share)


def transition_edges(lines: DataFrame, site: str = "https://www.shop.example") -> DataFrame:
    """Weighted links (src, dst, weight) from same-site referrers to requested URLs.

    Only request lines that carry a quoted referrer after the size count; the
    site prefix is cut from the referrer, leaving '/' when nothing remains.
    """
    ref = distinct_lines(lines.select(
        "log_file", "line_no", "received_at",
        F.regexp_extract("line", REFERRER_PATTERN, 4).alias("dst"),
        F.regexp_extract("line", REFERRER_PATTERN, 8).alias("referrer"),
        F.col("line").rlike(REFERRER_PATTERN).alias("ok"),
    ), "dst", "referrer", "ok")
    rest = F.substring(F.col("referrer"), len(site) + 1, 1 << 30)
    same_site = ref.where(F.col("ok") & F.col("referrer").startswith(site))
    return same_site.groupBy(
        F.when(rest == "", F.lit("/")).otherwise(rest).alias("src"), "dst"
    ).agg(F.count(F.lit(1)).alias("weight"))


def url_transition_rank(lines: DataFrame, site: str = "https://www.shop.example", damping: float = 0.85) -> DataFrame:
    """PageRank of the site's URLs over referrer links."""
    ranks = pagerank(transition_edges(lines, site), damping=damping)
    return ranks.select(F.col("node").alias("url"), "rank")


def page_flows(reqs_with_time: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often clients go from one URL to the next within ``gap_seconds``, and how many do."""
    timed = reqs_with_time.where(F.col("event_time").isNotNull())
    steps = next_events(timed, ["ip"], "event_time", ["log_file", "line_no"], "url", within_seconds=gap_seconds, name="to_url")
    per_client = steps.groupBy(F.col("url").alias("from_url"), "to_url", "ip").agg(F.count("*").alias("n"))
    return per_client.groupBy("from_url", "to_url").agg(F.sum("n").alias("steps"), F.count("*").alias("clients"))


def client_retention(reqs_with_time: DataFrame) -> DataFrame:
    """Clients by the day they were first seen and the days after it on which they came back.

    A client's days are combined first, so what is gathered for each client is
    at most one entry a day.
    """
    days = reqs_with_time.where(F.col("event_time").isNotNull()).select("ip", utc_date("event_time").alias("day")).distinct()
    seen = days.groupBy("ip").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days"))
    back = seen.select("first_day", F.explode("days").alias("day"))
    return back.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("clients"))


def missing_page_sources(lines: DataFrame) -> DataFrame:
    """Requests and clients per missing URL (status 404) and the page that linked to it.

    The referrer is null when the line has none, or an empty one or '-'.
    """
    parsed = with_request(lines.select("log_file", "line_no", "received_at", "line"), "line", "r")
    missing = F.col("r.status") == 404
    rest = F.when(missing, F.regexp_extract("line", REQUEST_PATTERN, 8))
    flat = parsed.select(
        "log_file", "line_no", "received_at", F.when(missing, F.col("r.url")).alias("url"), F.when(missing, F.col("r.ip")).alias("ip"),
        F.regexp_extract(rest, r'\A "([^"]*)"', 1).alias("referrer"),
    )
    found = distinct_lines(flat, "url", "ip", "referrer").where("url IS NOT NULL")
    named = found.withColumn("referrer", F.when(~F.col("referrer").isin("", "-"), F.col("referrer")))
    per_client = named.groupBy("url", "referrer", "ip").agg(F.count("*").alias("n"))
    return per_client.groupBy("url", "referrer").agg(F.sum("n").alias("requests"), F.count("*").alias("clients"))


def visit_sources(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits, clients and requests per referring host and first page of a visit.

    A client's visit ends where its next request comes more than ``gap_seconds``
    later.  The source is the host in the first request's referrer, null when
    that is no address.
    """
    parsed = lines.select("log_file", "line_no", "received_at", referred_request("line").alias("r"))
    flat = parsed.select("log_file", "line_no", "received_at", "r.client", "r.url", "r.time", "r.referrer")
    found = distinct_lines(flat, "client", "url", "time", "referrer").where("time IS NOT NULL")
    source = F.when(F.contains("referrer", F.lit("://")), F.lower(F.regexp_extract("referrer", "://([^/:?#]*)", 1)))
    # One row per client and second: its first request and how many there were.
    first = F.min(F.struct("log_file", "line_no", "url", source.alias("source"))).alias("first")
    seconds = found.groupBy("client", "time").agg(first, F.count("*").alias("n"))
    tagged = sessions(seconds, ["client"], "time", gap_seconds=gap_seconds, chunk_seconds=gap_seconds)
    visits = tagged.groupBy("client", "session_start").agg(F.min_by("first", "time").alias("first"), F.sum("n").alias("n"))
    per_client = visits.groupBy(F.col("first.source").alias("source"), F.col("first.url").alias("landing_url"), "client").agg(
        F.count("*").alias("visits"), F.sum("n").alias("requests")
    )
    return per_client.groupBy("source", "landing_url").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("clients"), F.sum("requests").alias("requests")
    )
