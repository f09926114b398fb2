"""What one run knows before it reads transfers: the registry lookups, the chain head,
the cursor and the block window.

The registry is read once per run: the provider directory, the sender allowlist and
the account owners are resolved lazily and, when ``materialize`` is set, checkpointed
into the session's checkpoint directory so that every later step of the run sees the
same snapshot and the lookups are not recomputed per join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators import registry
from paytally.operators.progress import BlockWindow, block_window, stored_cursor
from paytally.operators.transfers import incoming_transfers, transfer_scan, verified_payments
from paytally.operators.ledger import accepted_rows, payment_normalize
from paytally.plans.store import checkpoint_root
from paytally.settings import RunSettings
from paytally.sources import heads, schemas
from paytally.sources.tables import Tables


class RunContext:
    """Inputs of one run over one directory of tables."""

    def __init__(self, spark: SparkSession, tables: Tables | str, settings: RunSettings | None = None,
                 materialize: bool = False):
        self.spark = spark
        self.tables = tables if isinstance(tables, Tables) else Tables(spark, tables)
        self.settings = settings or RunSettings()
        self.materialize = materialize
        if materialize:
            checkpoint_root(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    def _lookup(self, df: DataFrame) -> tuple[DataFrame, bool]:
        """A registry lookup for the run, and whether it is small enough to broadcast.

        Jobs checkpoint the lookup, so every step of the run sees one snapshot of the
        registry; reports keep it lazy, so a long-lived session holds no cached lookups.
        Either way it is counted once and every join of the run reuses that decision.
        """
        kept = df.checkpoint(eager=True) if self.materialize else df
        return kept, kept.count() <= self.settings.broadcast_rows

    # registry -------------------------------------------------------------------
    @cached_property
    def namespace_hash(self) -> str:
        return registry.resolve_namespace(self.tables.entries, self.settings.namespace)

    @cached_property
    def _providers(self) -> tuple[DataFrame, bool]:
        return self._lookup(registry.provider_directory(self.tables.entries, self.tables.notes,
                                                        self.namespace_hash, self.settings.broadcast_rows))

    @property
    def providers(self) -> DataFrame:
        return self._providers[0]

    @property
    def providers_small(self) -> bool:
        return self._providers[1]

    @cached_property
    def _senders(self) -> tuple[DataFrame, bool]:
        return self._lookup(registry.sender_allowlist(self.tables.entries, self.settings.sender_prefix))

    @property
    def senders(self) -> DataFrame:
        return self._senders[0]

    @property
    def senders_small(self) -> bool:
        return self._senders[1]

    @cached_property
    def _accounts(self) -> tuple[DataFrame, bool]:
        return self._lookup(registry.account_lookup(self.tables.entries))

    @property
    def accounts(self) -> DataFrame:
        return self._accounts[0]

    @property
    def accounts_small(self) -> bool:
        return self._accounts[1]

    # chain head, cursor and window ------------------------------------------------
    @cached_property
    def chain_polls(self) -> DataFrame:
        """The tracked chain's head polls, decoded once per run (kept by jobs)."""
        return self._keep(heads.decoded_polls(self.chain_filter(self.tables.head_responses)))

    @cached_property
    def head(self) -> int:
        return heads.head_of_decoded(self.chain_polls, self.settings.chain_id)

    @cached_property
    def cursor_row(self):
        return stored_cursor(self.tables.block_cursor)

    @property
    def cursor(self) -> int:
        return self.cursor_row[0]

    @cached_property
    def window(self) -> BlockWindow:
        return block_window(self.cursor, self.head, self.settings.buffer)

    # the candidate chain ----------------------------------------------------------
    def scanned(self, from_block: int, to_block: int, transfers: DataFrame | None = None) -> DataFrame:
        s = self.settings
        return transfer_scan(self.tables.transfers if transfers is None else transfers, self.providers,
                             from_block, to_block, s.contract, s.chain_id, self.providers_small, typed=True)

    def incoming(self, scanned: DataFrame) -> DataFrame:
        return incoming_transfers(scanned, self.providers, self.providers_small)

    def verified(self, incoming: DataFrame, senders: DataFrame | None = None,
                 senders_small: bool | None = None) -> DataFrame:
        if senders is None:
            return verified_payments(incoming, self.senders, self.senders_small)
        return verified_payments(incoming, senders, bool(senders_small))

    def normalized(self, from_block: int, to_block: int, transfers: DataFrame | None = None) -> DataFrame:
        return payment_normalize(self.verified(self.incoming(self.scanned(from_block, to_block, transfers))))

    def accepted(self, from_block: int, to_block: int, transfers: DataFrame | None = None) -> DataFrame:
        return accepted_rows(self.normalized(from_block, to_block, transfers))

    def empty_ledger(self) -> DataFrame:
        return self.tables.spark.createDataFrame([], schemas.LEDGER)

    def chain_filter(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("chain_id") == self.settings.chain_id)
