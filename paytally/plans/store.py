"""State of the ledger job between runs, kept as Parquet under one directory.

Parquet tables take no transactional updates, so every run N writes only its own
``batch_id=N`` partitions, in a fixed order:

    rejected_polls/batch_id=N  chain-head polls that were rejected, with the reason
    rejects/batch_id=N      candidates that failed validation, with the reason
    ledger/batch_id=N       the run's new ledger rows
    credited_epoch/batch_id=N  under streaming: the last micro-batch whose late rows count
    paid_wallets/batch_id=N the wallets the ledger has paid after the run
    payers_start/batch_id=N what each payer has paid each wallet, over the whole ledger, once
    payers/batch_id=N       the same over the run's new rows alone
    leaderboard/batch_id=N  the whole leaderboard after the run
    cursor/batch_id=N       the cursor after the run -- written last; it commits run N
    run_log/batch_id=N      one row per attempt, ok or failed

``compact`` merges the ledger rows of many batches into ``merged/first_batch=A/last_batch=B``
and then lists the merged runs of batches in ``segments/batch_id=N``. From then on readers
take those files in place of the batches' own. The list is written in one step, after the
rows, so a compaction that stops midway changes nothing for readers and can be repeated.
The batches' own files stay: readers of earlier states may still need them.

Readers take the newest batch with a cursor partition as committed and ignore every
partition above it, so a run stopped after any write leaves the prior state in force,
and its rerun overwrites exactly its own partitions. The state starts from the
stored tables the job is given (``stored_ledger``, ``stored_leaderboard``,
``block_cursor``); the store never rewrites or deletes them. A single writer is
assumed.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.leaderboard import schema_conform
from paytally.operators.progress import stored_cursor
from paytally.operators.stats import merged_payers, wallet_payers
from paytally.sources import schemas
from paytally.sources.tables import Tables, folder_names, path_exists
from paytally.settings import DEFAULT_AS_OF


#: Rows of a merged ledger file, about a gigabyte.
ROWS_PER_FILE = 5_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, a shared location on a cluster.

    Only a local-mode session without one gets a fresh temporary folder; on a cluster
    ``spark.checkpoint.dir`` must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paytally-"))
    return sc.getCheckpointDir()


def new_state_dir(spark: SparkSession, name: str = "paytally-state") -> str:
    """A fresh directory for one job's state under the session's checkpoint directory."""
    return os.path.join(checkpoint_root(spark), name, uuid.uuid4().hex)


class LedgerStore:
    """Committed state of the ledger job over a base of stored tables."""

    def __init__(self, spark: SparkSession, state_dir: str, base: Tables):
        self.spark = spark
        self.state_dir = state_dir
        self.base = base

    def path(self, table: str, batch: int | None = None) -> str:
        p = os.path.join(self.state_dir, table)
        return p if batch is None else os.path.join(p, f"batch_id={batch}")

    def _read(self, table: str, schema) -> DataFrame | None:
        p = self.path(table)
        if not path_exists(self.spark, p):
            return None
        fields = schema.fields + [schemas.StructField("batch_id", schemas.L, False)]
        return self.spark.read.schema(schemas.StructType(fields)).parquet(p)

    # commits -------------------------------------------------------------------
    def committed_batch(self) -> int:
        """Newest batch whose cursor was written; 0 when no run has committed."""
        c = self._read("cursor", schemas.CURSOR)
        if c is None:
            return 0
        row = c.agg(F.max("batch_id").alias("b")).first()
        return int(row.b) if row and row.b is not None else 0

    def is_committed(self, batch: int) -> bool:
        c = self._read("cursor", schemas.CURSOR)
        return c is not None and c.where(F.col("batch_id") == batch).limit(1).count() > 0

    # reads as of a committed batch -----------------------------------------------
    def ledger(self, upto: int) -> DataFrame:
        base = self.base.stored_ledger.select(*schemas.LEDGER_COLUMNS)
        added = self._read("ledger", schemas.LEDGER)
        if added is None or upto <= 0:
            return base
        merged = self.segments(upto)
        if merged:
            paths = [self._merged_path(s.first_batch, s.last_batch) for s in merged]
            base = base.unionByName(self.spark.read.schema(schemas.LEDGER).parquet(*paths))
        loose = F.col("batch_id").between(merged[-1].last_batch + 1 if merged else 1, upto)
        return base.unionByName(added.where(loose).select(*schemas.LEDGER_COLUMNS))

    def new_rows(self, batch: int) -> DataFrame:
        added = self._read("ledger", schemas.LEDGER)
        if added is None:
            return self.base.stored_ledger.select(*schemas.LEDGER_COLUMNS).limit(0)
        return added.where(F.col("batch_id") == batch).select(*schemas.LEDGER_COLUMNS)

    def leaderboard(self, upto: int, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        if upto > 0:
            lb = self._read("leaderboard", schemas.LEADERBOARD)
            if lb is not None:
                return lb.where(F.col("batch_id") == upto).select(*schemas.LEADERBOARD_COLUMNS)
        return schema_conform(self.base.stored_leaderboard, as_of)

    def cursor(self, upto: int) -> tuple[int, _dt.datetime | None]:
        if upto > 0:
            c = self._read("cursor", schemas.CURSOR)
            if c is not None:
                return stored_cursor(c.where(F.col("batch_id") == upto))
        return stored_cursor(self.base.block_cursor)

    def cursor_frame(self, upto: int, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        """The committed cursor as a one-row frame; a missing cursor starts at block 0."""
        block, updated = self.cursor(upto)
        return self.spark.createDataFrame([(block, updated or as_of)], schemas.CURSOR)

    def paid_wallets(self, batch: int) -> DataFrame | None:
        """Wallets the ledger had paid as of ``batch``, when that batch recorded them."""
        if not path_exists(self.spark, self.path("paid_wallets", batch)):
            return None
        paid = self.spark.read.schema(schemas.PAID_WALLETS).parquet(self.path("paid_wallets", batch))
        return None if paid.isEmpty() else paid

    def payers(self, upto: int) -> DataFrame | None:
        """Who has paid each wallet as of ``upto``; None before ``start_payers``.

        A table over the whole ledger as of some batch, and what each later batch added.
        """
        merged = self.segments(upto)
        base = self._merged_payers(merged[-1].last_batch) if merged else None
        start = merged[-1].last_batch if merged else None
        if base is None or not path_exists(self.spark, base):
            start = self._payers_start(upto)
            if start is None:
                return None
            base = self.path("payers_start", start)
        whole = self.spark.read.schema(schemas.PAYERS).parquet(base)
        added = self._read("payers", schemas.PAYERS)
        if added is None or start == upto:
            return whole
        return merged_payers(whole.unionByName(added.where(F.col("batch_id").between(start + 1, upto)).drop("batch_id")))

    def _payers_start(self, upto: int) -> int | None:
        starts = [int(name.removeprefix("batch_id=")) for name in folder_names(self.spark, self.path("payers_start"))]
        whole = [b for b in starts if b <= upto and path_exists(self.spark, os.path.join(self.path("payers_start", b), "_SUCCESS"))]
        return max(whole, default=None)

    def start_payers(self, upto: int) -> None:
        """Sum up the whole ledger as of ``upto`` by wallet and payer, unless that was done before."""
        if self.payers(upto) is None:
            self.write("payers_start", upto, wallet_payers(self.ledger(upto)), schemas.PAYERS)

    def add_payers(self, batch: int) -> None:
        """Record what the batch's new ledger rows add to the wallets' payers."""
        self.write("payers", batch, wallet_payers(self.new_rows(batch)), schemas.PAYERS)

    def credited_epoch(self, upto: int) -> int:
        """The last streamed micro-batch whose late rows were credited as of ``upto``; -1 before the first."""
        epochs = self._read("credited_epoch", schemas.CREDITED_EPOCH)
        last = None if epochs is None else epochs.where(F.col("batch_id") <= upto).agg(F.max("epoch")).first()[0]
        return -1 if last is None else last

    def rejects(self, upto: int) -> DataFrame | None:
        r = self._read("rejects", schemas.REJECTS)
        return None if r is None else r.where(F.col("batch_id") <= upto)

    def run_log(self) -> DataFrame | None:
        return self._read("run_log", schemas.RUN_LOG)

    # compaction --------------------------------------------------------------------
    def _merged_path(self, first: int, last: int) -> str:
        return os.path.join(self.state_dir, "merged", f"first_batch={first}", f"last_batch={last}")

    def _merged_payers(self, last: int) -> str:
        return os.path.join(self.state_dir, "merged_payers", f"last_batch={last}")

    def segments(self, upto: int) -> list:
        """The merged runs of batches that readers of the state as of ``upto`` take, oldest first."""
        lists = self._read("segments", schemas.SEGMENTS)
        if lists is None:
            return []
        newest = lists.where(F.col("batch_id") <= upto).agg(F.max("batch_id")).first()[0]
        return [] if newest is None else lists.where(F.col("batch_id") == newest).orderBy("first_batch").collect()

    def compact(self, stop_after: str | None = None) -> bool:
        """Merge the committed batches since the last compaction; false if there are less than two.

        The wallets' payers are merged as well. Earlier segments that are no larger than what follows them are merged along, so each
        row is rewritten only about log2(batches) times and few segments are left.
        ``stop_after`` ("rows") rehearses a stop before the new list is written.
        """
        upto = self.committed_batch()
        merged = self.segments(upto)
        first = merged[-1].last_batch + 1 if merged else 1
        if upto <= first:
            return False
        added = self._read("ledger", schemas.LEDGER)
        rows = added.where(F.col("batch_id").between(first, upto)).select(*schemas.LEDGER_COLUMNS)
        size = rows.count()
        while merged and merged[-1].n_rows <= size:
            last = merged.pop()
            rows = rows.unionByName(self.spark.read.schema(schemas.LEDGER).parquet(self._merged_path(last.first_batch, last.last_batch)))
            first, size = last.first_batch, size + last.n_rows
        (rows.repartitionByRange(max(1, -(-size // ROWS_PER_FILE)), "block_number", "tx_hash").sortWithinPartitions("block_number", "tx_hash")
         .write.mode("overwrite").parquet(self._merged_path(first, upto)))
        payers = self.payers(upto)
        if payers is not None:
            payers.write.mode("overwrite").parquet(self._merged_payers(upto))
        if stop_after == "rows":
            return False
        segments = [(s.first_batch, s.last_batch, s.n_rows) for s in merged] + [(first, upto, size)]
        self.write("segments", upto, self.spark.createDataFrame(segments, schemas.SEGMENTS).coalesce(1), schemas.SEGMENTS)
        return True

    # writes of one batch ---------------------------------------------------------
    def write(self, table: str, batch: int, df: DataFrame, schema) -> None:
        """Overwrite the batch's own partition of ``table`` (never another batch's)."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
          .write.mode("overwrite").parquet(self.path(table, batch))

    def log_run(self, batch: int, started_at: _dt.datetime, ok: bool, error: str | None) -> None:
        row = [(batch, started_at, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), ok, error)]
        self.spark.createDataFrame(row, schemas.RUN_LOG).coalesce(1).write.mode("append") \
            .parquet(self.path("run_log", batch))
