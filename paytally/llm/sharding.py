"""Shards of nearly equal bytes whose documents lie close in their metadata.

A k-d tree over numeric metadata: each node is cut at the weighted median of its widest
dimension, for all nodes of a level at once, until every leaf is one shard. Medians come
from two counted passes over 16 key bits each, so no node's rows are ever gathered. The
last 12 key bits are a row's hash: rows that agree in a dimension can still be divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.storage import in_global_order, keep, running_before

#: The tree's nodes are held by the driver and sent to every task.
MOST_SHARDS = 65_536


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """How many shards keep the average at or under ``target_bytes``."""
    return max(1, -(-total_bytes // target_bytes))


def kd_shards(rows: DataFrame, weight: str, dimensions: list[Column], row_hash: Column, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``rows``; ``weight`` is a column of positive longs.

    A null in a dimension counts as the smallest value.
    """
    if not 1 <= shards <= MOST_SHARDS:
        raise ValueError(f"shards must be between 1 and {MOST_SHARDS}")
    spark, names = rows.sparkSession, [f"_d{i}" for i in range(len(dimensions))]
    raw = rows.select("*", *[d.cast("double").alias(n) for d, n in zip(dimensions, names)])
    ends = raw.agg(*[f(n).alias(f"{k}{n}") for n in names for k, f in (("low", F.min), ("high", F.max))]).first()
    scaled = {n: F.coalesce(((F.col(n) - (ends[f"low{n}"] or 0)) / (((ends[f"high{n}"] or 0) - (ends[f"low{n}"] or 0)) or 1)
                             * ((1 << 20) - 1)).cast("long"), F.lit(0).cast("long")) for n in names}
    placed = keep(raw.withColumns(scaled).withColumns({"_tie": F.pmod(row_hash, F.lit(4096)), "shard": F.lit(0)}), "kd-rows")
    nodes = {0: shards}  # first shard of a node: how many shards it holds
    while any(n > 1 for n in nodes.values()):
        spans = placed.groupBy("shard").agg(F.sum(weight).alias("total"), *[(F.max(n) - F.min(n)).alias(n) for n in names]).collect()
        cuts = [(r["shard"], max(range(len(names)), key=lambda i: r[names[i]]), r["total"] * (n // 2) / n, r["shard"] + n // 2)
                for r in spans if (n := nodes[r["shard"]]) > 1]
        nodes = {s: k for first, n in nodes.items() for s, k in ((first, n // 2), (first + n // 2, n - n // 2)) if k}
        if not cuts:
            break
        table = F.broadcast(spark.createDataFrame(cuts, "shard int, dimension int, below double, right int"))
        keyed = placed.join(table, "shard").withColumn("key", F.get(F.array(*names), F.col("dimension")) * 4096 + F.col("_tie"))
        coarse = _crossing(keyed.withColumn("bin", F.expr("key div 65536")), weight)
        fine = keyed.join(F.broadcast(coarse.select("shard", "bin", "before")), "shard").where("key div 65536 = bin") \
            .withColumn("below", F.col("below") - F.col("before")).drop("before").withColumn("bin", F.col("key"))
        found = {r["shard"]: r["bin"] for r in _crossing(fine, weight).collect()}
        table = F.broadcast(spark.createDataFrame([(s, d, found[s], right) for s, d, _, right in cuts], "shard int, dimension int, cut long, right int"))
        key = F.get(F.array(*names), F.col("dimension")) * 4096 + F.col("_tie")
        placed = placed.join(table, "shard", "left").withColumn("shard", F.when(key > F.col("cut"), F.col("right")).otherwise(F.col("shard"))) \
            .drop("dimension", "cut", "right")
    return placed.drop(*names, "_tie")


def _crossing(keyed: DataFrame, weight: str) -> DataFrame:
    """Per node the bin in which the summed weight reaches ``below``, and the weight before it."""
    order = Window.partitionBy("shard").orderBy("bin")
    sums = keyed.groupBy("shard", "bin").agg(F.sum(weight).alias("held"), F.first("below").alias("below"))
    upto = sums.withColumn("upto", F.sum("held").over(order))
    return (upto.where("upto >= below").groupBy("shard").agg(F.min(F.struct("bin", (F.col("upto") - F.col("held")).alias("before"))).alias("b"))
            .select("shard", "b.bin", "b.before"))


def with_slots(sharded: DataFrame, order: str) -> DataFrame:
    """Add ``slot``: each row's place in its shard by ``order``, gapless from 0, without gathering a shard."""
    laid, part, place = in_global_order(sharded, ["shard", order], "slots")
    before = running_before(laid.groupBy(part).agg(F.count("*").alias("rows")), part, "rows")
    first = running_before(laid.groupBy("shard").agg(F.count("*").alias("rows")), "shard", "rows").withColumnRenamed("_before", "_first")
    return (laid.join(F.broadcast(before), part).join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("_before") + F.col(place) - F.col("_first")).drop(part, place, "_before", "_first"))
