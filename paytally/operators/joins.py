"""Join strategy for registry-derived lookups.

Providers, allowed senders and account owners come from the registry and are small
next to the transfers they filter, but they grow with the registry. A lookup is
broadcast only after counting its rows against a bound; beyond the bound it takes a
shuffle join, in which ``lookup_join`` spreads hot keys (a busy wallet or sender) over
many tasks. Adaptive execution can't do that behind an aggregated lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.settings import DEFAULT_BROADCAST_ROWS


def bounded_broadcast(lookup: DataFrame, bound: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it is proven small, else unchanged.

    ``bound`` is either a row limit, checked by counting the lookup (a cheap aggregate of
    partial counts per task), or a boolean when the caller has already counted the
    lookup it derives from: ``True`` broadcasts, ``False`` keeps a shuffle join.
    """
    return F.broadcast(lookup) if is_small(lookup, bound) else lookup


def is_small(df: DataFrame, bound: int | bool = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` is proven to have at most ``bound`` rows (or the caller's decision when a boolean)."""
    if isinstance(bound, bool):
        return bound
    return bound > 0 and df.count() <= bound


#: Keys that a sketch of the rows tracks, how many of the commonest it reports, and the parts a hot one is dealt to.
TRACKED_KEYS, TOP_KEYS, HOT_PARTS = 10_000, 200, 64


def hot_keys(rows: DataFrame, key: str) -> list:
    """Values of ``key`` that each hold more rows than an even shuffle partition would."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k(`{key}`, {TOP_KEYS}, {TRACKED_KEYS})").alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [k.item for k in found.top or () if k["count"] * partitions > found.n]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, bound: int | bool = DEFAULT_BROADCAST_ROWS,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` with a lookup where ``key`` equals ``lookup_key``; ``how`` is inner or left.

    A lookup proven small is broadcast. Otherwise rows with a hot key are dealt to many
    parts by their content, and the lookup's rows for it are copied to each part.
    """
    if is_small(lookup, bound):
        return rows.join(F.broadcast(lookup), F.col(key) == F.col(lookup_key), how)
    hot = hot_keys(rows, key)
    if not hot:
        return rows.join(lookup, F.col(key) == F.col(lookup_key), how)
    dealt = rows.withColumn("_part", F.when(F.col(key).isin(hot), F.pmod(F.xxhash64(*rows.columns), F.lit(HOT_PARTS))).otherwise(F.lit(0)))
    parts = F.when(F.col(lookup_key).isin(hot), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    copied = lookup.withColumn("_copy", F.explode(parts))
    return dealt.join(copied, (F.col(key) == F.col(lookup_key)) & (F.col("_part") == F.col("_copy")), how).drop("_part", "_copy")
