"""Lookups against small, bounded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest lookup table that is ever broadcast on purpose.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Above the bound the frame is returned as it is and the join falls back
    to the planner's shuffle strategies, so a growing side never lands whole
    on every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def map_lookup(mapping: Mapping, key: Column, value_type: str | None = None) -> Column:
    """Look ``key`` up in a literal map; NULL for absent or NULL keys.

    The map is a constant of the plan, so the lookup needs no join.  Values
    may be ``None`` for keys that are known but carry no value.
    """
    if not mapping:
        return F.lit(None).cast(value_type or "string")
    pairs = []
    for k, v in mapping.items():
        pairs.append(F.lit(k))
        lit_v = F.lit(v)
        pairs.append(lit_v.cast(value_type) if value_type else lit_v)
    m = F.create_map(*pairs)
    return F.try_element_at(m, key)
