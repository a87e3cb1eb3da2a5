"""An archive of all requests by UTC day that stays right as late and re-sent lines arrive.

A load rewrites only the days that it changes: those that get new lines, and
those that lose a line to a copy received earlier.  Stored and new lines are
compared by key; whole rows move only when they are written by day.  Lines that
are no requests are kept in a table of their own, by the day they were received.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.latest import latest_per_key
from quarry.functions.logline import stamp_time
from quarry.functions.timeparts import utc_date
from quarry.sources.keyed import subdirs
from quarry.sources.versions import Versions

# Common or combined log format.  Groups: 1 client, 2 user, 3 time, 4 method, 5 url, 6 protocol,
# 7 status, 8 size, 9 a space if referrer and agent follow, 10 referrer, 11 agent; any other line has none.
ENTRY_PATTERN = (
    r'(?s)\A(?:(\S+) \S+ (\S+) \[([^\]"]*)\] "([^\s"]+) ([^\s"]+)(?: ([^\s"]+))?" (\d{3}) (\d+|-)(?:( )"([^"]*)" "([^"]*)")?|.*)\z'
)
_REWRITE = '$1 $2 $4 $5 $6 $7 $8 "$3"$9"$10"$11'

KEY = ["log_file", "line_no"]
REQUEST_COLUMNS = (
    "log_file", "line_no", "day", "requested_at", "client", "user", "method", "url", "protocol", "status", "bytes", "referrer", "agent",
)
_ROW = (
    "log_file string, line_no bigint, received_at timestamp, line string, requested_at timestamp, client string, user string, "
    "method string, url string, protocol string, status int, bytes bigint, referrer string, agent string, kind string, day date"
)
_FILES = "log_file string, load string, kind string, day date"


def log_entries(lines: DataFrame) -> DataFrame:
    """Every line as a request or, with ``kind`` 'rejected' and its text in ``line``, as none.

    ``day`` is the UTC day of the request, of receipt for rejected lines.  A
    size of '-' is 0 bytes and one beyond a bigint null; a missing protocol,
    referrer or agent is null.
    """
    # A line that is no request is rewritten to start with a space, which a client cannot.
    split = lines.withColumn("_all", F.regexp_replace("line", ENTRY_PATTERN, _REWRITE)).withColumn("_parts", F.split("_all", " ", 8))
    part = lambda i: F.col("_parts")[i]
    quoted = split.withColumn("_quoted", F.split(part(7), '"', 5)).withColumn("requested_at", stamp_time(F.col("_quoted")[1]))
    ok = ~F.col("_all").startswith(" ") & F.col("requested_at").isNotNull()
    more = F.col("_quoted")[2] == " "
    fields = {
        "client": part(0), "user": part(1), "method": part(2), "url": part(3), "protocol": F.nullif(part(4), F.lit("")),
        "status": part(5).try_cast("int"), "bytes": F.when(part(6) == "-", F.lit(0)).otherwise(part(6).try_cast("bigint")),
        "referrer": F.when(more, F.col("_quoted")[3]), "agent": F.when(more, F.col("_quoted")[4]),
    }
    named = quoted.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    kept = F.col("_ok")
    return named.select(
        "log_file", "line_no", "received_at", F.when(~kept, F.col("line")).alias("line"), F.when(kept, F.col("requested_at")).alias("requested_at"),
        *[F.when(kept, value).alias(name) for name, value in fields.items()],
        F.when(kept, "requests").otherwise("rejected").alias("kind"),
        F.when(kept, utc_date("requested_at")).otherwise(utc_date("received_at")).alias("day"),
    )


def _same_line(a: str, b: str) -> Column:
    return F.col(f"{a}.log_file").eqNullSafe(F.col(f"{b}.log_file")) & F.col(f"{a}.line_no").eqNullSafe(F.col(f"{b}.line_no"))


class LogArchive:
    """Requests and rejected lines under ``root``, one row for each (log_file, line_no): the copy received first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, self.root)

    def _read(self, folders: dict[str, str], table: str, schema: str) -> DataFrame:
        """Rows of the named parts (``kind=.../day=...``), each in the load that wrote it last."""
        paths = [f"{self.root}/{table}/load={load}/{part}" for part, load in sorted(folders.items())]
        if not paths:
            # The limit lets the planner know that it is empty: joins with it read nothing.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}/").parquet(*paths)

    def load(self, lines: DataFrame) -> list[str]:
        """Add lines (log_file, line_no, received_at, line); return the parts that were rewritten.

        The order and grouping of loads do not matter, and loading lines again
        changes nothing.  A load that stops halfway is not seen; run it again.
        """
        current = self.versions.current()
        load = uuid.uuid4().hex
        # One row per line, parsed and written once: the load reads it several times.
        arrived = f"{self.root}/arrived/load={load}"
        one_each = latest_per_key(lines.select("log_file", "line_no", "received_at", "line"), KEY, ["received_at"], smallest=True)
        log_entries(one_each).write.parquet(arrived)
        new = self.spark.read.schema(_ROW).parquet(arrived)
        part = F.concat(F.lit("kind="), "kind", F.lit("/day="), F.col("day").cast("string"))
        # How many of them each file has for each part.
        counted = f"{self.root}/counted/load={load}"
        new.groupBy("kind", "day", "log_file").agg(F.count("*").alias("n")).write.parquet(counted)
        counts = self.spark.read.schema("kind string, day date, log_file string, n bigint").parquet(counted)
        # Stored copies can only lie where lines of the same files do.
        files = self._read(current, "files", _FILES)
        same_file = F.col("a.log_file").eqNullSafe(F.col("b.log_file"))
        near = files.alias("a").join(counts.alias("b"), same_file, "left_semi")
        near = {r[0] for r in near.select(part).distinct().collect()}
        stored = self._read({p: at for p, at in current.items() if p in near}, "data", _ROW).select(new.columns)
        copies = lambda rows: rows.select(*KEY, part.alias("part"), F.struct("received_at", F.xxhash64(*new.columns).alias("content")).alias("copy"))
        again = copies(new).alias("a").join(copies(stored).alias("b"), _same_line("a", "b"))
        found = f"{self.root}/again/load={load}"
        earlier = F.col("a.copy") < F.col("b.copy")
        again.select("a.log_file", "a.line_no", F.col("a.part").alias("new_part"), "b.part", earlier.alias("earlier")).write.parquet(found)
        again = self.spark.read.schema("log_file string, line_no bigint, new_part string, part string, earlier boolean").parquet(found)

        # A part changes if not all of its new lines are stored already, or if it loses one.
        changes = counts.select(part.alias("part"), "n").union(again.selectExpr("if(earlier, part, new_part)", "if(earlier, 1L, -1L)"))
        touched = {r[0] for r in changes.groupBy("part").agg(F.sum("n").alias("n")).where("n > 0").collect()}
        if not touched:
            return []
        fresh = new.alias("a").join(again.where("NOT earlier").alias("b"), _same_line("a", "b"), "left_anti")
        old = self._read({p: at for p, at in current.items() if p in touched}, "data", _ROW).select(new.columns)
        kept = old.alias("a").join(again.where("earlier").alias("b"), _same_line("a", "b"), "left_anti")
        fresh.unionByName(kept).hint("rebalance", "kind", "day").write.partitionBy("kind", "day").parquet(f"{self.root}/data/load={load}")
        written = {f"{kind}/{day}": load for kind in subdirs(self.spark, f"{self.root}/data/load={load}") for day in subdirs(self.spark, f"{self.root}/data/load={load}/{kind}")}
        # A file stays listed for a part that lost its last line of it: a later load only looks there in vain.
        listed = self._read({p: at for p, at in current.items() if p in touched}, "files", _FILES).select("kind", "day", "log_file")
        added = counts.where(F.coalesce(part.isin(touched), F.lit(True))).select("kind", "day", "log_file")
        added.union(listed).distinct().hint("rebalance", "kind", "day").write.partitionBy("kind", "day").parquet(f"{self.root}/files/load={load}")
        self.versions.publish({p: at for p, at in current.items() if p not in touched} | written)
        return sorted(touched)

    def requests(self) -> DataFrame:
        """All requests; a filter on ``day`` reads only those days."""
        return self._rows("requests").select(*REQUEST_COLUMNS)

    def rejected(self) -> DataFrame:
        """Lines that are no requests: log_file, line_no, received_at, line."""
        return self._rows("rejected").select("log_file", "line_no", "received_at", "line")

    def _rows(self, kind: str) -> DataFrame:
        parts = {p: at for p, at in self.versions.current().items() if p.startswith(f"kind={kind}/")}
        return self._read(parts, "data", _ROW)
