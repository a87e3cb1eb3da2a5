"""A copy of raw access logs in which nobody can tell who visited."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import exists

# client, identity, user, and the rest of the line from the bracketed time on.
PERSONAL_PATTERN = r"(?s)\A(\S+) (\S+) (\S+) (\[.*)\z"


def pseudonym(value: Column, secret: str, kind: str) -> Column:
    """A keyed hash of ``value`` as 64 hex digits; values of another ``kind`` get other tokens.

    The secret travels with the function's code and not as a literal, which
    Spark would write into plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def token(values: pd.Series) -> pd.Series:
        sign = lambda v: hmac.digest(key, f"{kind}:{v}".encode(), hashlib.sha256).hex()
        return values.map(sign, na_action="ignore")

    return token(value)


def pseudonymize_log(lines: DataFrame, secret: str, path: str, held_back_path: str) -> DataFrame:
    """Write ``lines`` with tokens for clients and users to ``path``; read the copy back.

    Equal clients have equal tokens in every run with the same ``secret``, and
    so have users; a user ``-`` (none) stays.  Lines that do not start like a
    log line may hold an address anywhere, so they go to ``held_back_path`` as
    they are.  Neither path may exist.  URLs and referrers are left alone.
    """
    if not secret:
        raise ValueError("an empty secret would let anyone work out the tokens")
    spark = lines.sparkSession
    for target in (path, held_back_path):
        if exists(spark, target):
            raise FileExistsError(target)
    splits = F.coalesce(F.col("line").rlike(PERSONAL_PATTERN), F.lit(False))
    part = lambda group: F.regexp_extract("line", PERSONAL_PATTERN, group)
    found = lines.where(splits).select(
        "log_file", "line_no", "received_at", part(1).alias("client"), part(2).alias("identity"), part(3).alias("user"), part(4).alias("rest")
    )
    user = F.when(F.col("user") == "-", "-").otherwise(pseudonym(F.col("user"), secret, "user"))
    copy = found.withColumns({"client": pseudonym(F.col("client"), secret, "client"), "user": user})
    lines.where(~splits).write.parquet(held_back_path)
    copy.write.parquet(path)
    return spark.read.parquet(path)
