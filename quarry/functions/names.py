"""Normal forms for free-text names typed by people."""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Executors may not have this package installed: ship its task code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c) -> Column:
    """Unicode NFC form of a string column (Arrow-batched; Spark has no built-in)."""
    return _nfc(F.col(c) if isinstance(c, str) else c)


def name_key(c) -> Column:
    """NFC, trimmed, inner white-space runs collapsed to one space, lower case."""
    x = nfc(c)
    x = F.regexp_replace(x, r"\A\s+|\s+\z", "")
    x = F.regexp_replace(x, r"\s+", " ")
    return F.lower(x)
