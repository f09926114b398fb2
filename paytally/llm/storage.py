"""Intermediate tables in the session's shared checkpoint folder, and positions in a global order."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.plans.store import new_state_dir

_recorders: list[list[str]] = []


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a folder, in any store Spark reads."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    This cuts the lineage: executors lost later cost a read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_state_dir(spark, f"llm-{name}")
    for made in _recorders:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """Collect the paths of the tables that ``keep`` makes inside the block."""
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.remove(made)


def drop_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete tables whose paths ``recorded_tables`` collected in this process, and forget them."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def in_global_order(df: DataFrame, order: list[str], name: str) -> tuple[DataFrame, str, str]:
    """Range-partition and sort ``df``, keep it, and record each row's part and place in it.

    Returns the kept table and the names of its two added columns. Places are gapless
    from 0 in every part, and parts ascend with ``order``.
    """
    part, place = free_name(df, "_part"), free_name(df, "_place")
    low = F.lit((1 << 33) - 1)
    laid = (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn(part, F.spark_partition_id())
            .withColumn(place, F.monotonically_increasing_id().bitwiseAND(low)))
    return keep(laid, name), part, place


def running_before(totals: DataFrame, part: str, value: str) -> DataFrame:
    """Sum of ``value`` over all earlier parts; ``totals`` has one row per part."""
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias("_before"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
