"""Landing raw transfers into a typed table laid out for block-range reads.

Each distinct ``seq`` is stored once, with the parsed block number, lower-cased
addresses and a ``block_bucket`` partition column, sorted by block within each file so
that Parquet statistics prune further inside a bucket. Rows whose block number is not
all digits cannot be placed in a bucket and go to a quarantine instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paytally.functions import is_digits, utc_literal
from paytally.sources import schemas
from paytally.operators.transfers import one_per_seq, typed_transfers
from paytally.sources.tables import path_exists

# Width of a block bucket: 100,000 blocks, about 2.3 days of chain time at 2 s a block.
# Within a bucket, each file holds a sorted block range, so file and row-group statistics
# prune a run's window further.
BLOCK_BUCKET_WIDTH = 100_000

LANDED_COLUMNS = ["seq", "hash", "blockNumber", "timeStamp", "from", "to", "value", "gasUsed", "contract",
                  "chain_id", "landed_at", "block_number", "from_address", "to_address", "block_bucket"]


LANDED = StructType(
    [f for f in schemas.TRANSFERS.fields]
    + [StructField("block_number", LongType(), True), StructField("from_address", StringType(), True),
       StructField("to_address", StringType(), True), StructField("block_bucket", LongType(), True)]
)


def read_landed(spark: SparkSession, path: str, extra_partitions: tuple[str, ...] = ()) -> DataFrame:
    """The landed transfer table with its explicit schema (partition columns typed as bigint)."""
    fields = list(LANDED.fields) + [StructField(p, LongType(), True) for p in extra_partitions]
    return spark.read.schema(StructType(fields)).parquet(path)


def block_bucket(block: F.Column | str = "block_number", width: int = BLOCK_BUCKET_WIDTH) -> F.Column:
    c = F.col(block) if isinstance(block, str) else block
    return F.floor(c / F.lit(width)).cast(LongType())


def bucket_range_filter(from_block: int, to_block: int, width: int = BLOCK_BUCKET_WIDTH) -> F.Column:
    """Partition filter selecting the buckets that can hold blocks ``from_block``..``to_block``."""
    return F.col("block_bucket").between(max(from_block, 0) // width, max(to_block, 0) // width)


def transfer_landing(raw: DataFrame, width: int = BLOCK_BUCKET_WIDTH) -> DataFrame:
    """Typed, deduplicated transfers with a block bucket; rows with unreadable blocks are left out."""
    t = typed_transfers(raw.where(is_digits("blockNumber")))
    t = t.where(F.col("block_number").isNotNull()).withColumn("block_bucket", block_bucket("block_number", width))
    return one_per_seq(t.select(*LANDED_COLUMNS))


def quarantined_transfers(raw: DataFrame) -> DataFrame:
    """Rows whose block number is not all digits (or overflows), one per seq."""
    bad = ~is_digits("blockNumber") | F.col("blockNumber").try_cast(LongType()).isNull()
    return one_per_seq(raw.where(bad))


def write_landed(landed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write landed transfers partitioned by bucket, each file's rows sorted by block.

    Rows are range-partitioned on (block number, seq), so every task writes a contiguous
    block range of balanced size (a busy bucket is split over several tasks rather than
    gathered in one), and Parquet row-group statistics prune blocks inside a bucket.
    """
    (landed.repartitionByRange("block_number", "seq").sortWithinPartitions("block_number", "seq")
     .write.mode(mode).partitionBy("block_bucket").parquet(path))


# The append-only table that runs share: partitioned by landing day, then by block bucket.

LANDED_DAY = "landed_day"


def _day_number(landed_at: F.Column | str = "landed_at") -> F.Column:
    """Days from 1970 to the landing day."""
    return F.unix_date(F.to_date(landed_at)).cast(LongType())


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The shared landed table, with both partition columns."""
    return read_landed(spark, path, (LANDED_DAY,))


def land_new(raw: DataFrame, path: str) -> None:
    """Append the transfers of ``raw`` that the table at ``path`` lacks.

    Rows with equal ``seq`` are copies of one landing and so share its day: only the days
    that ``raw`` brings are searched for them. Landing the same rows again, or finishing a
    landing that was cut off, adds what is missing and nothing twice. Rows with unreadable
    blocks are left to ``quarantined_transfers``. One landing runs at a time.
    """
    new = transfer_landing(raw).withColumn(LANDED_DAY, _day_number())
    if path_exists(raw.sparkSession, path):
        days = raw.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).select(_day_number("first"), _day_number("last")).first()
        if days[0] is None:
            return
        held = read_arrivals(raw.sparkSession, path).where(F.col(LANDED_DAY).between(*days)).select("seq", LANDED_DAY)
        new = new.join(held, ["seq", LANDED_DAY], "left_anti")
    (new.repartitionByRange(LANDED_DAY, "block_number", "seq").sortWithinPartitions(LANDED_DAY, "block_number", "seq")
     .write.mode("append").partitionBy(LANDED_DAY, "block_bucket").parquet(path))


def new_arrivals(landed: DataFrame, cursor: int, last_run: _dt.datetime | None, to_block: int) -> DataFrame:
    """Landed transfers up to ``to_block`` that are above the cursor or landed after the last run.

    The first condition is on partitions alone, so old buckets are read only for the days
    since the last run.
    """
    above, fresh = F.col("block_number") > cursor, F.col("block_bucket") >= (cursor + 1) // BLOCK_BUCKET_WIDTH
    if last_run is not None:
        at = utc_literal(last_run)
        above, fresh = above | (F.col("landed_at") > at), fresh | (F.col(LANDED_DAY) >= _day_number(at))
    return landed.where(fresh).where(above & F.col("block_number").between(1, to_block)).drop(LANDED_DAY)
