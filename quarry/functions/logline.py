"""Parsing web access-log lines with Spark's regular-expression functions.

A line is accepted when it matches, as a whole, the layout

    client ' - - [' stamp '] "' (GET|POST) ' ' url ' ' protocol '" ' status ' ' size rest

where client, url and protocol are runs of non-space characters, status is
exactly three digits, size is digits or '-' (meaning 0) and rest is anything.
Lines with an authenticated user, another or lower-case method, no protocol, a
status of another length or leading spaces do not match.  When several splits
fit, the greedy stamp takes the longest bracketed text.

Everything runs inside the JVM.  ``with_request`` first reads the text after
the last '] "' with a short anchored pattern and falls back to the whole-line
pattern only for lines that start like a request but fail there;
``with_request_regex`` is the whole-line pattern alone, a single
``regexp_replace`` that rewrites a line into space-separated fields for
``split``.  The two agree on every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Whole-line request pattern; (?s) lets "any text" and "anything" span any
# character.  Groups: 1 client, 2 bracketed stamp, 3 method, 4 url,
# 5 protocol, 6 status, 7 size, 8 rest of the line.
REQUEST_PATTERN = (
    r'(?s)\A(\S+) - - \[(.*)\] "(GET|POST) (\S+) (\S+)" (\d{3}) (\d+|-)(.*)\z'
)

# Same layout, followed by a quoted referrer after the size.  Group 8 is the
# referrer.
REFERRER_PATTERN = (
    r'(?s)\A(\S+) - - \[(.*)\] "(GET|POST) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)".*\z'
)

# The written time inside the brackets: dd/Mon/yyyy:HH:MM:SS and a +hhmm or
# -hhmm offset, English month abbreviations as written in the common log format.
STAMP_PATTERN = (
    r"\A\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}"
    r":\d{2}:\d{2}:\d{2} [+-]\d{4}\z"
)
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_FIELDS = ("ip", "stamp", "method", "url", "protocol", "status", "size")


def _line(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The request layout or, failing that, any line (group 9).  Rewriting a line
# with it yields the fields separated by single spaces, the bracketed stamp
# last, for a request, and six spaces before the line otherwise: fields other
# than the stamp cannot hold white space and the client cannot be empty, so a
# leading space marks a rejected line.  One regex pass validates and extracts.
_EITHER_PATTERN = REQUEST_PATTERN.replace(r"\A", r"\A(?:", 1).replace(r"\z", r"|(.*))\z")
_REWRITE = "$1 $3 $4 $5 $6 $7 $2$9"


def with_request_regex(df: DataFrame, line: str = "line", name: str = "r") -> DataFrame:
    """``with_request`` done entirely by the whole-line pattern (one regex pass per line)."""
    rewritten = F.col("__rw")
    ok = rewritten.isNotNull() & ~rewritten.startswith(" ")
    staged = df.withColumn("__rw", F.regexp_replace(F.col(line), _EITHER_PATTERN, _REWRITE)).withColumn(
        "__parts", F.when(ok, F.split(rewritten, " ", 7))
    )
    parts = F.col("__parts")
    return staged.withColumn(name, F.when(parts.isNotNull(), _fields(parts))).drop("__rw", "__parts")


def _fields(parts: Column) -> Column:
    """Struct of request fields from [ip, method, url, protocol, status, size, stamp]."""
    size = parts.getItem(5)
    return F.struct(
        parts.getItem(0).alias("ip"),
        parts.getItem(6).alias("stamp"),
        parts.getItem(1).alias("method"),
        parts.getItem(2).alias("url"),
        parts.getItem(3).alias("protocol"),
        parts.getItem(4).cast("int").alias("status"),
        F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")).alias("bytes"),
    )


# The start of a request line: the client token, then ' - - ['.
_PREFIX_PATTERN = r"\A\S+ - - \["
# What must follow the bracketed stamp's closing '] "'; group 6 catches the rest otherwise.
_TAIL_PATTERN = r'(?s)\A(?:(GET|POST) (\S+) (\S+)" (\d{3}) (\d+|-).*|(.*))\z'
_CLOSE = '] "'


def with_request(df: DataFrame, line: str = "line", name: str = "r") -> DataFrame:
    """Add struct column ``name`` with the parsed fields of ``line``; null when it does not match.

    Fields: ip, stamp (bracketed text), method, url, protocol, status (int),
    bytes (bigint; 0 for '-', null beyond bigint).

    The greedy stamp ends at the last '] "' for which the rest of the line
    reads as a request, so the text after the *last* '] "' is tried first,
    with a short anchored pattern; when it reads as a request, that is the
    split the whole-line pattern would take.  Only lines that start like a
    request but fail there (another method, a '] "' inside the URL) go
    through the whole-line pattern.  Each costly expression sits in its own
    projection, so each runs at most once per line.
    """
    ln = F.col(line)
    staged = (
        df.withColumn("__pre", F.coalesce(ln.rlike(_PREFIX_PATTERN), F.lit(False)) & (F.instr(ln, _CLOSE) > 0))
        .withColumn("__tail", F.when(F.col("__pre"), F.substring_index(ln, _CLOSE, -1)))
        .withColumn("__tr", F.regexp_replace(F.col("__tail"), _TAIL_PATTERN, "$1 $2 $3 $4 $5 $6"))
        .withColumn(
            "__fast",
            F.when(F.col("__tr").isNotNull() & ~F.col("__tr").startswith(" "), F.split(F.col("__tr"), " ", 6)),
        )
        .withColumn(
            "__slow",
            F.when(F.col("__pre") & F.col("__fast").isNull(), F.regexp_replace(ln, _EITHER_PATTERN, _REWRITE)),
        )
        .withColumn(
            "__slow_parts",
            F.when(F.col("__slow").isNotNull() & ~F.col("__slow").startswith(" "), F.split(F.col("__slow"), " ", 7)),
        )
    )
    fast = F.col("__fast")
    ip = F.substring_index(ln, " ", 1)
    stamp_len = F.length(ln) - F.length(ip) - F.lit(6) - F.lit(3) - F.length(F.col("__tail"))
    stamp = F.substring(ln, F.length(ip) + F.lit(7), stamp_len)
    fast_parts = F.array(ip, fast.getItem(0), fast.getItem(1), fast.getItem(2), fast.getItem(3), fast.getItem(4), stamp)
    parts = F.when(fast.isNotNull(), fast_parts).otherwise(F.col("__slow_parts"))
    staged = staged.withColumn("__parts", parts)
    out = staged.withColumn(name, F.when(F.col("__parts").isNotNull(), _fields(F.col("__parts"))))
    return out.drop("__pre", "__tail", "__tr", "__fast", "__slow", "__slow_parts", "__parts")


def requests_only(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose line is a request, as ``keep`` columns plus the parsed fields.

    Non-requests are dropped by ``inline`` over a zero- or one-element array
    rather than by a filter: a filter on the parsed struct would be pushed
    below the projection and evaluate the regex a second time.
    """
    staged = with_request(df.select(*keep, line), line, "__r")
    return staged.select(*keep, F.inline(F.when(F.col("__r").isNotNull(), F.array(F.col("__r")))))


def is_request(line="line") -> Column:
    """True when the whole line matches the request layout."""
    return F.coalesce(_line(line).rlike(REQUEST_PATTERN), F.lit(False))


def referrer(line="line") -> Column:
    """The quoted referrer after the size, or null when the line has none."""
    ln = _line(line)
    return F.when(ln.rlike(REFERRER_PATTERN), F.regexp_extract(ln, REFERRER_PATTERN, 8))


def stamp_time(stamp) -> Column:
    """UTC instant of a ``dd/Mon/yyyy:HH:MM:SS +hhmm`` text; null if it reads otherwise."""
    s = _line(stamp)
    return F.when(s.rlike(STAMP_PATTERN), F.try_to_timestamp(s, F.lit(STAMP_FORMAT)))


# A request with a written time and a quoted referrer.  Groups: 1 client, 2 time,
# 3 url, 4 referrer.
REFERRED_PATTERN = (
    rf'(?s)\A(\S+) - - \[({STAMP_PATTERN[2:-2].replace("(", "(?:")})\] "(?:GET|POST) (\S+) \S+" \d{{3}} (?:\d+|-) "([^"]*)".*\z'
)


def referred_request(line="line") -> Column:
    """Struct of client, url, time (UTC) and referrer; its fields are null when the line has no such layout."""
    # One pass rewrites the line into fields; the time holds one space, the referrer any number.
    parts = F.split(F.regexp_replace(_line(line), REFERRED_PATTERN + r"|(?s)\A.*\z", "$1 $3 $2 $4"), " ", 5)

    def fields(p: Column) -> Column:
        time = F.when(p[0] != "", F.try_to_timestamp(F.concat_ws(" ", p[2], p[3]), F.lit(STAMP_FORMAT)))
        known = lambda c: F.when(time.isNotNull(), c)
        return F.struct(known(p[0]).alias("client"), known(p[1]).alias("url"), time.alias("time"), known(p[4]).alias("referrer"))

    return F.transform(F.array(parts), fields)[0]


def first_bracket(line="line") -> Column:
    """Text inside the first '[' ... ']' of a line, null when there is none."""
    ln = _line(line)
    pat = r"(?s)\[([^\]]*)\]"
    return F.when(ln.rlike(pat), F.regexp_extract(ln, pat, 1))


def method(line="line") -> Column:
    """Run of characters right after the first double quote, up to a space or quote; null when empty."""
    ln = _line(line)
    pat = r'(?s)\A[^"]*"([^\s"]+)'
    return F.when(ln.rlike(pat), F.regexp_extract(ln, pat, 1))


def distinct_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """One row per (log_file, line_no), keeping the first-received copy.

    ``cols`` are carried along; copies of a pair hold the same line, and the
    earliest ``received_at`` decides when they would not.  A hash aggregate with
    partial combining, so a pair sent many times never lands whole in one task.
    """
    carry = [c for c in cols if c not in ("log_file", "line_no", "received_at")]
    packed = F.struct(F.col("received_at").alias("received_at"), *[F.col(c).alias(c) for c in carry])
    return lines.groupBy("log_file", "line_no").agg(F.min(packed).alias("__first")).select(
        "log_file", "line_no", *[F.col(f"__first.{c}").alias(c) for c in ("received_at", *carry)]
    )


def parsed_requests(lines: DataFrame, *, with_time: bool = False, tally: Observation | None = None) -> DataFrame:
    """Parsed requests, one per distinct (log_file, line_no) whose first-received line matches.

    Columns: log_file, line_no, ip, url, status, bytes, and with ``with_time``
    also ``event_time`` (UTC; null when the stamp does not read as a time).
    ``tally`` counts ``lines`` and ``dropped`` ones in the same pass.

    The regex runs before the shuffle, and each field is picked by an aggregate
    of its own, so only those that the caller goes on to use travel.
    """
    parsed = with_request(lines.select("log_file", "line_no", "received_at", "line"), "line", "r")
    flat = parsed.select("log_file", "line_no", "received_at", F.col("r").isNotNull().alias("ok"), "r.*")
    fields = ["ip", "url", "status", "bytes"]
    if with_time:
        flat, fields = flat.withColumn("event_time", stamp_time("stamp")), [*fields, "event_time"]
    firsts = flat.groupBy("log_file", "line_no").agg(*[F.min_by(c, "received_at").alias(c) for c in ("ok", *fields)])
    if tally is not None:
        firsts = firsts.observe(tally, F.count("*").alias("lines"), F.count_if(~F.col("ok")).alias("dropped"))
    return firsts.where("ok").drop("ok")
