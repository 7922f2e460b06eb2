"""Joining per-key results back to rows when one key may hold a large share of them.

Per-key results come from aggregates that combine map-side, so they are small
per key.  Joining them back by a plain shuffle would send every row of a heavy
key to one task; instead the per-key table is broadcast when its row count is
under a checked bound, and otherwise only the heavy keys (each above a fixed
share of the rows, hence few) are broadcast while the rest is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.sources import storage

# Broadcast a per-key table up to this many keys (about 20 MB for short keys and a few numbers).
MAX_BROADCAST_KEYS = 250_000
# In the shuffled path, a key with more than this share of all rows counts as heavy.
HEAVY_SHARE = 1e-4


def join_key_stats(rows: DataFrame, stats: DataFrame, key: str,
                   max_broadcast_keys: int = MAX_BROADCAST_KEYS,
                   heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Left-join per-key statistics (one row per non-null key, with a ``_n`` row count) to ``rows``.

    Rows with a null key get null statistics without entering any join.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    unkeyed = rows.filter(F.col(key).isNull())
    stat_cols = [c for c in stats.columns if c != key]
    null_stats = unkeyed.select("*", *[F.lit(None).cast(stats.schema[c].dataType).alias(c) for c in stat_cols])
    n_keys = stats.count()
    if n_keys <= max_broadcast_keys:
        joined = keyed.join(F.broadcast(stats), key, "left")
    else:
        stats = storage.checkpoint(stats)  # several joins read it
        total = stats.agg(F.sum("_n")).first()[0] or 0
        heavy = stats.filter(F.col("_n") > F.lit(total * heavy_share))  # at most 1 / heavy_share keys
        light = stats.join(F.broadcast(heavy.select(key)), key, "left_anti")
        hot_rows = keyed.join(F.broadcast(heavy), key, "inner")
        cold_rows = keyed.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key, "left")
        joined = hot_rows.unionByName(cold_rows)
    return joined.unionByName(null_stats.select(*joined.columns))
