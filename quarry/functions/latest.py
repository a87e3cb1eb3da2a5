"""Pick one row per key by a total order, as a hash aggregate.

``groupBy(key).agg(max(struct(order..., rest...)))`` keeps the greatest row of
each key.  Spark orders structs field by field with nulls lowest, which is the
"greatest by ..., nulls lowest" rule the keyed tables use.  Unlike a
``row_number`` window it needs no sort and combines partially before the
shuffle, so a key with many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the greatest (or smallest) by ``order`` then the other columns.

    ``order`` lists the columns compared first; the remaining non-key columns
    follow in table order as tie-breakers, so the choice is repeatable.  Output
    columns keep the input order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    pick = F.min if smallest else F.max
    packed = F.struct(*[F.col(_q(c)).alias(f"f{i}") for i, c in enumerate(ranked)])
    out = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(pick(packed).alias("__row"))
    by_name = {c: F.col(f"__row.f{i}").alias(c) for i, c in enumerate(ranked)}
    return out.select(*[F.col(_q(c)) if c in keys else by_name[c] for c in df.columns])
