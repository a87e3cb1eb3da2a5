"""Reports over the ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.logline import REFERRED_PATTERN, REQUEST_PATTERN
from quarry.operators import logs
from quarry.plans.loads import write_quarantine
from quarry.sources.tables import new_work_dir, read_table

# Parsed requests in DuckDB: first-received copy of each (log_file, line_no),
# kept when the whole line matches the request layout.
PARSED_REQUESTS_SQL = f"""
firsts AS (
  SELECT log_file, line_no, arg_min(line, received_at) AS line
  FROM access_lines GROUP BY log_file, line_no),
req AS (
  SELECT log_file, line_no,
    regexp_extract(line, '{REQUEST_PATTERN}', 1) AS ip,
    regexp_extract(line, '{REQUEST_PATTERN}', 2) AS stamp,
    regexp_extract(line, '{REQUEST_PATTERN}', 4) AS url,
    CAST(regexp_extract(line, '{REQUEST_PATTERN}', 6) AS INTEGER) AS status,
    CASE WHEN regexp_extract(line, '{REQUEST_PATTERN}', 7) = '-' THEN 0
         ELSE TRY_CAST(regexp_extract(line, '{REQUEST_PATTERN}', 7) AS BIGINT) END AS bytes
  FROM firsts WHERE regexp_full_match(line, '{REQUEST_PATTERN}'))
"""

# Written time of a stamp in DuckDB, null unless it reads dd/Mon/yyyy:HH:MM:SS +hhmm.
STAMP_TIME_SQL = (
    "CASE WHEN regexp_full_match({s}, '\\d{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\\d{{4}}"
    ":\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}') THEN try_strptime({s}, '%d/%b/%Y:%H:%M:%S %z') END"
)


def _with_requests(body: str) -> str:
    return f"WITH {PARSED_REQUESTS_SQL}\n{body}"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def requests(spark: SparkSession, folder: str, *, with_time: bool = False) -> DataFrame:
    return logs.requests(lines(spark, folder), with_time=with_time)


ACCESS_LOG_PARSE_SQL = _with_requests("SELECT log_file, line_no, ip, url, status, bytes FROM req")


def access_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed requests, one per distinct line that matches the log layout."""
    return requests(spark, folder)


LOG_REJECTED_LINES_SQL = f"""
SELECT log_file, line_no, line FROM (
  SELECT log_file, line_no, arg_min(line, received_at) AS line FROM access_lines GROUP BY log_file, line_no)
WHERE NOT regexp_full_match(line, '{REQUEST_PATTERN}')
"""


def log_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines the parser cannot turn into a request, as written to the quarantine table."""
    return write_quarantine(logs.rejected_lines(lines(spark, folder)), new_work_dir(spark, "log-rejects"))


LOG_UNIQUE_IPS_SQL = _with_requests("SELECT DISTINCT ip FROM req")


def log_unique_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients of parsed requests."""
    return logs.unique_ips(requests(spark, folder))


LOG_OK_COUNT_BY_URL_SQL = _with_requests('SELECT url, count(*) AS "count" FROM req WHERE status = 200 GROUP BY url')


def log_ok_count_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 requests per URL."""
    return logs.ok_count_by_url(requests(spark, folder))


LOG_CLIENT_ERROR_COUNT_SQL = _with_requests(
    'SELECT count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS "count" FROM req'
)


def log_client_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of 4xx responses."""
    return logs.client_error_count(requests(spark, folder))


LOG_LARGE_RESPONSE_COUNT_SQL = _with_requests('SELECT count(*) FILTER (WHERE bytes > 5000) AS "count" FROM req')


def log_large_response_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of responses above 5000 bytes."""
    return logs.large_response_count(requests(spark, folder))


LOG_TOP_URL_SQL = _with_requests(
    'SELECT url, count(*) AS "count" FROM req GROUP BY url ORDER BY "count" DESC, url ASC LIMIT 1'
)


def log_top_url(spark: SparkSession, folder: str) -> DataFrame:
    """Most requested URL with its count."""
    return logs.top_url(requests(spark, folder))


LOG_TOP_404_URL_SQL = _with_requests(
    'SELECT url, count(*) AS "count" FROM req WHERE status = 404 GROUP BY url ORDER BY "count" DESC, url ASC LIMIT 1'
)


def log_top_404_url(spark: SparkSession, folder: str) -> DataFrame:
    """URL with the most 404 responses, with that count."""
    return logs.top_url(requests(spark, folder), status=404)


LOG_BYTES_BY_URL_SQL = _with_requests(
    "SELECT url, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, max(bytes) AS max_bytes FROM req GROUP BY url"
)


def log_bytes_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and largest response per URL."""
    return logs.bytes_by_url(requests(spark, folder))


LOG_ERROR_RATE_BY_URL_SQL = _with_requests(
    """SELECT url, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_rate
FROM req GROUP BY url"""
)


def log_error_rate_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 4xx and 5xx responses per URL."""
    return logs.error_rate_by_url(requests(spark, folder))


LOG_STATUS_CLASS_COUNTS_SQL = _with_requests(
    """SELECT substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes FROM req GROUP BY 1"""
)


def log_status_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per status class."""
    return logs.status_class_counts(requests(spark, folder))


LOG_DISTINCT_CLIENTS_PER_URL_SQL = _with_requests(
    "SELECT url, count(*) AS requests, count(DISTINCT ip) AS clients FROM req GROUP BY url"
)


def log_distinct_clients_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct clients per URL."""
    return logs.distinct_clients_per_url(requests(spark, folder))


def log_approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients per URL (HyperLogLog++)."""
    return logs.approx_distinct_clients(requests(spark, folder))


LOG_TOP_CLIENTS_SQL = _with_requests(
    """SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests, bytes
FROM (SELECT ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM req GROUP BY ip)
ORDER BY requests DESC, ip LIMIT 10"""
)


def log_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest clients."""
    return logs.top_clients(requests(spark, folder))


LOG_REQUESTS_BY_HOUR_SQL = _with_requests(
    f""", timed AS (SELECT *, {STAMP_TIME_SQL.format(s='stamp')} AS t FROM req)
SELECT date_trunc('hour', t) AS hour, count(*) AS requests, count(DISTINCT ip) AS clients, CAST(sum(bytes) AS BIGINT) AS bytes
FROM timed WHERE t IS NOT NULL GROUP BY 1"""
)


def log_requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, clients and bytes per UTC hour of the written time."""
    return logs.requests_by_hour(requests(spark, folder, with_time=True))


def log_response_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size."""
    return logs.response_size_quantiles(requests(spark, folder))


LOG_METHOD_COUNTS_SQL = """
SELECT method, count(*) AS lines FROM (
  SELECT log_file, line_no, min(regexp_extract(line, '^[^"]*"([^\\s"]+)', 1)) AS method
  FROM access_lines WHERE regexp_matches(line, '^[^"]*"[^\\s"]') GROUP BY log_file, line_no)
GROUP BY method
"""


def log_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per request method as written."""
    return logs.method_counts(lines(spark, folder))


LOG_LATE_LINES_SQL = f"""
WITH p AS (
  SELECT log_file, line_no, min(received_at) AS first_received, arg_min(line, received_at) AS line
  FROM access_lines GROUP BY log_file, line_no),
t AS (
  SELECT *, {STAMP_TIME_SQL.format(s="regexp_extract(line, '\\[([^\\]]*)\\]', 1)")} AS logged_at
  FROM p WHERE regexp_matches(line, '\\[[^\\]]*\\]'))
SELECT log_file, line_no, logged_at, first_received,
       CAST(floor((epoch_us(first_received) - epoch_us(logged_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE logged_at IS NOT NULL AND epoch_us(first_received) - epoch_us(logged_at) > CAST(3600 AS BIGINT) * 1000000
"""


def log_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines received more than an hour after their written time."""
    return logs.late_lines(lines(spark, folder))


LOG_RESENT_LINES_SQL = """
SELECT log_file, count(*) AS rows, count(DISTINCT line_no) AS lines, count(*) - count(DISTINCT line_no) AS resent,
       max(line_no) AS max_line_no, max(line_no) - count(DISTINCT line_no) AS missing
FROM access_lines GROUP BY log_file
"""


def log_resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received against distinct lines per log file."""
    return logs.resent_lines(lines(spark, folder))


LOG_CLIENT_SESSIONS_SQL = _with_requests(
    f""", timed AS (
  SELECT ip, url, {STAMP_TIME_SQL.format(s='stamp')} AS t FROM req),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY ip ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY ip ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM timed WHERE t IS NOT NULL),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS requests, count(DISTINCT url) AS urls
FROM numbered GROUP BY ip, sid"""
)


def log_client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Client sessions split at 30 minutes of inactivity."""
    return logs.client_sessions(requests(spark, folder, with_time=True))


def log_url_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """URLs with at least 1% of parsed requests, with estimated counts."""
    return logs.url_heavy_hitters(requests(spark, folder))


def log_url_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the site's URLs over same-site referrer links."""
    return logs.url_transition_rank(lines(spark, folder))


_TIMED = f"""timed AS (SELECT *, {STAMP_TIME_SQL.format(s='stamp')} AS t FROM req)"""

LOG_PAGE_FLOWS_SQL = _with_requests(
    f""", {_TIMED},
steps AS (
  SELECT ip, url, t, lead(url) OVER w AS to_url, lead(t) OVER w AS later FROM timed WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY ip ORDER BY t, log_file, line_no))
SELECT url AS from_url, to_url, count(*) AS steps, count(DISTINCT ip) AS clients
FROM steps WHERE later - t <= INTERVAL 30 MINUTE GROUP BY ALL"""
)


def log_page_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Steps that clients take from one URL to the next within half an hour."""
    return logs.page_flows(requests(spark, folder, with_time=True))


LOG_CLIENT_RETENTION_SQL = _with_requests(
    f""", {_TIMED},
days AS (SELECT DISTINCT ip, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day FROM timed WHERE t IS NOT NULL),
clients AS (SELECT ip, min(day) AS first_day FROM days GROUP BY ip)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS clients
FROM days JOIN clients USING (ip) GROUP BY ALL"""
)


def log_client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the clients first seen on a day come back on each later day."""
    return logs.client_retention(requests(spark, folder, with_time=True))


LOG_MISSING_PAGE_SOURCES_SQL = f"""
WITH {PARSED_REQUESTS_SQL},
missing AS (
  SELECT url, ip, nullif(nullif(regexp_extract(regexp_extract(line, '{REQUEST_PATTERN}', 8), '^ "([^"]*)"', 1), ''), '-') AS referrer
  FROM req JOIN firsts USING (log_file, line_no) WHERE status = 404)
SELECT url, referrer, count(*) AS requests, count(DISTINCT ip) AS clients FROM missing GROUP BY ALL
"""


def log_missing_page_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that link to missing ones."""
    return logs.missing_page_sources(lines(spark, folder))


# Every request of the archive in DuckDB, whatever its method and user.
_ENTRY = (
    r'(\S+) \S+ (\S+) \[([^\]"]*)\] "([^\s"]+) ([^\s"]+)(?: ([^\s"]+))?" (\d{3}) (\d+|-)(?: "[^"]*" "[^"]*")?'
)
_ENDING = r' "([^"]*)" "([^"]*)"$'


def _entry(group: int) -> str:
    return f"regexp_extract(line, '{_ENTRY}', {group})"


def _ending(group: int) -> str:
    """Referrer or agent, which only follow a size."""
    return f"""CASE WHEN regexp_matches(line, '" \\d{{3}} (\\d+|-){_ENDING}') THEN regexp_extract(line, '{_ENDING}', {group}) END"""


ACCESS_LOG_ARCHIVE_SQL = f"""
WITH firsts AS (SELECT log_file, line_no, arg_min(line, received_at) AS line FROM access_lines GROUP BY ALL),
timed AS (SELECT *, {STAMP_TIME_SQL.format(s=_entry(3))} AS requested_at FROM firsts WHERE regexp_full_match(line, '{_ENTRY}'))
SELECT log_file, line_no, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, requested_at, {_entry(1)} AS client, {_entry(2)} AS user,
  {_entry(4)} AS method, {_entry(5)} AS url, nullif({_entry(6)}, '') AS protocol, CAST({_entry(7)} AS INTEGER) AS status,
  CASE WHEN {_entry(8)} = '-' THEN 0 ELSE TRY_CAST({_entry(8)} AS BIGINT) END AS bytes,
  {_ending(1)} AS referrer, {_ending(2)} AS agent
FROM timed WHERE requested_at IS NOT NULL
"""


def _referred(group: int) -> str:
    return f"regexp_extract(line, '{REFERRED_PATTERN}', {group})"


LOG_VISIT_SOURCES_SQL = f"""
WITH firsts AS (SELECT log_file, line_no, arg_min(line, received_at) AS line FROM visit_lines GROUP BY ALL),
req AS (
  SELECT log_file, line_no, {_referred(1)} AS client, try_strptime({_referred(2)}, '%d/%b/%Y:%H:%M:%S %z') AS t,
         {_referred(3)} AS url, {_referred(4)} AS referrer
  FROM firsts WHERE regexp_full_match(line, '{REFERRED_PATTERN}')),
marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM req WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY client ORDER BY t, log_file, line_no)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY client ORDER BY t, log_file, line_no) AS visit FROM marked),
visits AS (
  SELECT client, visit, count(*) AS requests, first(url ORDER BY t, log_file, line_no) AS landing_url,
         first(CASE WHEN contains(referrer, '://') THEN lower(regexp_extract(referrer, '://([^/:?#]*)', 1)) END ORDER BY t, log_file, line_no) AS source
  FROM numbered GROUP BY ALL)
SELECT source, landing_url, count(*) AS visits, count(DISTINCT client) AS clients, CAST(sum(requests) AS BIGINT) AS requests
FROM visits GROUP BY ALL
"""


def log_visit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites send visitors, where these land and how much they look at."""
    return logs.visit_sources(read_table(spark, folder, "visit_lines"))
