"""Pick one row per key by an ordering, as an aggregate.

``max(struct(order..., payload...))`` is a plain aggregate: Spark combines it
map-side before the shuffle, so a key holding a third of all rows still sends
only one partial row per task. A window with ``row_number`` would instead sort
every row of that key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None, smallest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or smallest) ``order`` tuple.

    Rows that tie on the whole ``order`` tuple are broken by the remaining
    columns, so the result is deterministic. Output columns: ``columns`` (all
    columns by default) in their original order.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"p{i}") for i, c in enumerate(rest)]
    pick = F.min if smallest else F.max
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_pick"))
    names = {c: f"_pick.o{i}" for i, c in enumerate(order)}
    names.update({c: f"_pick.p{i}" for i, c in enumerate(rest)})
    return picked.select(*[F.col(c) if c in keys else F.col(names[c]).alias(c) for c in columns])
