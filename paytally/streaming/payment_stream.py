"""The ledger cycle under Structured Streaming.

Transfers are read as a file stream in landing order. Each micro-batch, handled in
``foreachBatch`` one at a time:

1. lands its rows into the typed, bucketed transfer table under ``landed/epoch=E``;
2. reads the registry afresh and the chain head known at the batch's latest landing
   time, and runs the cycle over the landed table: the final blocks after the
   cursor, plus late rows, in blocks the cursor already passed but not before the
   stream's first block, of this batch and of earlier ones that no cycle has credited.
   So every landed row whose block lies in the final window counts however late it lands,
   also when no chain head was known yet when it did;
3. writes the last credited micro-batch, rejects, ledger rows, leaderboard and, last, the
   cursor through the run store.

A restart from the checkpoint replays at most the last unfinished micro-batch: its
landing overwrites its own partition, and ledger deduplication against the committed
ledger makes the replayed cycle add nothing twice. ``finish`` runs a last cycle with
the head from every poll once the stream has been drained. Distinct sender counts
are computed exactly, in batch, inside each micro-batch.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.functions import utc_literal
from paytally.operators.progress import block_window, cursor_advance, stored_cursor
from paytally.plans.context import RunContext
from paytally.plans.cycle import RunResult, _attempt, _write_batch
from paytally.plans.store import LedgerStore, new_state_dir
from paytally.settings import RunSettings
from paytally.sources import heads, landing, schemas
from paytally.sources.tables import Tables, is_folder, path_exists, table_path


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class PaymentStream:
    """A restartable streaming ledger job over a folder of landed transfer files."""

    def __init__(self, spark: SparkSession, tables_dir: str, source_dir: str, state_dir: str,
                 settings: RunSettings | None = None, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, batch_time_stamps: bool = True):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.source_dir = source_dir
        self.state_dir = state_dir
        self.settings = settings or RunSettings()
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger
        self.batch_time_stamps = batch_time_stamps
        self.store = LedgerStore(spark, state_dir, self.tables)
        self.first_block = stored_cursor(self.tables.block_cursor)[0] + 1

    @property
    def landed_path(self) -> str:
        return os.path.join(self.state_dir, "landed")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.state_dir, "checkpoint")

    def _landed(self) -> DataFrame | None:
        if not path_exists(self.spark, self.landed_path):
            return None
        return landing.read_landed(self.spark, self.landed_path, ("epoch",))

    def _settings_now(self) -> RunSettings:
        return self.settings.with_(as_of=_now()) if self.batch_time_stamps else self.settings

    def _cycle(self, epoch: int | None, head_until: _dt.datetime | None) -> RunResult | None:
        """One cycle over the landed table, up to micro-batch ``epoch`` (None: all that have landed)."""
        store = self.store
        committed = store.committed_batch()
        batch = committed + 1
        s = self._settings_now()
        ctx = RunContext(self.spark, self.tables, s, materialize=True)
        polls = ctx.chain_filter(self.tables.head_responses)
        if head_until is not None:
            polls = polls.where(F.col("fetched_at") <= utc_literal(head_until))
        row = heads.chain_head(polls).first()
        landed = self._landed()
        if row is None or row.head_block is None or landed is None:
            return None
        cursor, cursor_at = store.cursor(committed)
        window = block_window(cursor, int(row.head_block), s.buffer)
        credited = store.credited_epoch(committed)
        if epoch is None:
            epoch = landed.agg(F.max("epoch")).first()[0]
            if epoch is None or (window.is_empty and epoch <= credited):
                return None
        lo = min(self.first_block, window.from_block)
        hi = max(window.to_block, cursor)
        in_window = F.col("block_number").between(window.from_block, window.to_block)
        window_buckets = landing.bucket_range_filter(window.from_block, window.to_block)
        # Late rows can only be in the partitions of micro-batches that no cycle has credited;
        # the partition-only predicate lets Spark read just those plus the window's buckets.
        owed = F.col("epoch") > credited
        late = owed & F.col("block_number").between(self.first_block, cursor)
        rows = landed.where((owed | window_buckets) & ((window_buckets & in_window) | late)).drop("epoch")
        result = RunResult(batch, window, False, store)

        def body():
            ctx.namespace_hash
            normalized = ctx.normalized(lo, hi, rows)
            new_cursor = cursor_advance(self.spark, cursor, cursor_at, window, s.as_of)
            store.write("credited_epoch", batch, self.spark.createDataFrame([(epoch,)], schemas.CREDITED_EPOCH), schemas.CREDITED_EPOCH)
            _write_batch(store, batch, ctx, normalized, committed, new_cursor, None)
            result.committed = True

        _attempt(self.spark, store, batch, body)
        return result

    def _micro_batch(self, df: DataFrame, epoch: int) -> None:
        landed = landing.transfer_landing(df)
        landing.write_landed(landed, os.path.join(self.landed_path, f"epoch={epoch}"))
        latest = df.agg(F.max("landed_at").alias("t")).first()
        if latest is None or latest.t is None:
            return
        self._cycle(epoch, latest.t)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        reader = self.spark.readStream.schema(schemas.TRANSFERS)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        writer = (reader.parquet(self.source_dir).writeStream
                  .foreachBatch(self._micro_batch)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(processingTime=processing_time) if processing_time else \
            writer.trigger(availableNow=available_now)
        return writer.start()

    def finish(self) -> RunResult | None:
        """A last cycle with the head from every poll, after the stream has been drained."""
        return self._cycle(None, None)

    def ledger(self) -> DataFrame:
        return self.store.ledger(self.store.committed_batch())

    def leaderboard(self) -> DataFrame:
        return self.store.leaderboard(self.store.committed_batch())


def run_stream_to_end(spark: SparkSession, tables_dir: str, source_dir: str, state_dir: str,
                      file_glob: str | None = None, settings: RunSettings | None = None,
                      max_files_per_trigger: int | None = None) -> PaymentStream:
    """Drain the transfer stream (restarting from its checkpoint if one exists) and run the final cycle."""
    stream = PaymentStream(spark, tables_dir, source_dir, state_dir, settings, file_glob, max_files_per_trigger)
    q = stream.start(available_now=True)
    q.awaitTermination()
    stream.finish()
    return stream


def _drained(spark: SparkSession, tables_dir: str) -> PaymentStream:
    """Stream the ``transfers`` table, which may be one file or a folder of part files."""
    path = table_path(spark, tables_dir, "transfers")
    folder, name = (path, None) if is_folder(spark, path) else os.path.split(path)
    return run_stream_to_end(spark, tables_dir, folder, new_state_dir(spark, "stream"), file_glob=name)


def payment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger once the whole ``transfers`` table has been streamed and a last cycle ran."""
    return _drained(spark, tables_dir).ledger()


def leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard the streaming job leaves once the whole transfer stream was processed."""
    return _drained(spark, tables_dir).leaderboard()
