"""Explicit schemas of every table the job reads or writes.

Nothing is inferred: readers pass these schemas to Spark, and writers conform their
output to them with ``DataFrame.to``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, B = StringType(), LongType(), IntegerType(), BooleanType()
TS = TimestampNTZType()
AMOUNT = DecimalType(20, 6)


def _schema(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


ENTRIES = _schema(
    ("namehash", S, False), ("parent_hash", S, False), ("label", S, False),
    ("full_name", S, False), ("tba", S, True),
)

NOTES = _schema(("entry_hash", S, False), ("label", S, False), ("interpreted_data", S, True))

# Transfers as the explorer returned them: every field is text.
TRANSFERS = _schema(
    ("hash", S, False), ("blockNumber", S, False), ("timeStamp", S, False), ("from", S, False),
    ("to", S, True), ("value", S, False), ("gasUsed", S, True), ("contract", S, False),
    ("chain_id", L, False), ("seq", L, False), ("landed_at", TS, False),
)

RESPONSES = _schema(
    ("response_id", L, False), ("wallet", S, False), ("contract", S, False), ("chain_id", L, False),
    ("from_block", L, False), ("to_block", L, False), ("http_status", I, False), ("body", S, True),
    ("fetched_at", TS, False),
)

HEAD_RESPONSES = _schema(
    ("poll_id", L, False), ("chain_id", L, False), ("http_status", I, False), ("body", S, False),
    ("fetched_at", TS, False),
)

RUNS = _schema(
    ("run_id", L, False), ("started_at", TS, False), ("finished_at", TS, True), ("ok", B, True),
    ("error", S, True),
)

BLOCK_CURSOR = _schema(("id", I, False), ("last_processed_block", L, False), ("updated_at", TS, False))

LEDGER = _schema(
    ("tx_hash", S, False), ("block_number", L, False), ("timestamp", TS, False),
    ("from_address", S, False), ("from_entry_name", S, False), ("to_address", S, False),
    ("to_provider_id", S, False), ("provider_entry_name", S, True), ("value_usdc", AMOUNT, False),
    ("gas_used", L, True), ("created_at", TS, False), ("updated_at", TS, False),
)

# The older deployment stored its ledger in the current layout.
STORED_LEDGER = LEDGER

LEADERBOARD = _schema(
    ("provider_entry_namehash", S, False), ("provider_entry_name", S, False), ("provider_id", S, False),
    ("wallet_address", S, False), ("total_usdc_received", AMOUNT, False), ("transaction_count", L, False),
    ("unique_sender_count", L, False), ("first_transaction_at", TS, True), ("last_transaction_at", TS, True),
    ("created_at", TS, False), ("updated_at", TS, False),
)

# Columns an older layout of the leaderboard carried and the current one drops.
RETIRED_LEADERBOARD_COLUMNS = (
    "last_processed_block", "last_transaction_block", "processing_checkpoint", "state_validation_hash",
)

STORED_LEADERBOARD = StructType(
    [StructField(f.name, f.dataType, True) for f in LEADERBOARD.fields]
    + [
        StructField("last_processed_block", L, True), StructField("last_transaction_block", L, True),
        StructField("processing_checkpoint", S, True), StructField("state_validation_hash", S, True),
    ]
)

CURSOR = _schema(("last_processed_block", L, False), ("updated_at", TS, False))

RUN_LOG = _schema(
    ("run_id", L, False), ("started_at", TS, False), ("finished_at", TS, True), ("ok", B, True),
    ("error", S, True),
)

REJECTS = _schema(
    ("seq", L, False), ("provider_entry_namehash", S, False), ("tx_hash", S, True), ("reason", S, False),
)

# Transfers landed from successful explorer answers: text exactly as the answer gave it.
RESPONSE_TRANSFERS = _schema(
    ("response_id", L, False), ("position", L, False), ("hash", S, True), ("blockNumber", S, True),
    ("timeStamp", S, True), ("from", S, True), ("to", S, True), ("value", S, True), ("gasUsed", S, True),
    ("contract", S, True), ("chain_id", L, False),
)

# The same for candidates from explorer answers, which have no landing order of their own.
ANSWER_REJECTS = _schema(
    ("response_id", L, False), ("position", L, False), ("provider_entry_namehash", S, False), ("tx_hash", S, True),
    ("reason", S, False),
)

# Wallet block ranges that no good answer covers yet.
OWED_RANGES = _schema(
    ("wallet", S, False), ("from_block", L, False), ("to_block", L, False), ("reason", S, False), ("attempts", L, False),
)

# How stored payments agree with the landed transfers.
RECONCILED = _schema(("tx_hash", S, False), ("status", S, False), ("stored_usdc", AMOUNT, False), ("landed_usdc", AMOUNT, True))

# Runs of batches whose ledger rows were merged, as of a batch.
SEGMENTS = _schema(("first_batch", L, False), ("last_batch", L, False), ("n_rows", L, False))

# The last streamed micro-batch whose late rows a batch credited.
CREDITED_EPOCH = _schema(("epoch", L, False))

# What each payer has paid each wallet (both lower-case).
PAYERS = _schema(
    ("to_address", S, False), ("from_address", S, False), ("payments", L, False), ("total_usdc", DecimalType(38, 6), False),
    ("first_tx", TS, False), ("last_tx", TS, False),
)

# Wallets the ledger has paid, as of a batch (lower-case).
PAID_WALLETS = _schema(("wallet_address", S, False))

REJECTED_POLLS = _schema(
    ("poll_id", L, False), ("chain_id", L, False), ("http_status", I, False), ("body", S, True),
    ("fetched_at", TS, False), ("reason", S, False),
)

INPUT_TABLES = {
    "entries": ENTRIES,
    "notes": NOTES,
    "transfers": TRANSFERS,
    "responses": RESPONSES,
    "head_responses": HEAD_RESPONSES,
    "runs": RUNS,
    "block_cursor": BLOCK_CURSOR,
    "stored_ledger": STORED_LEDGER,
    "stored_leaderboard": STORED_LEADERBOARD,
}

# Columns each input must carry; the retired leaderboard columns are optional.
REQUIRED_COLUMNS = {
    name: [f.name for f in schema.fields if not (name == "stored_leaderboard" and f.name in RETIRED_LEADERBOARD_COLUMNS)]
    for name, schema in INPUT_TABLES.items()
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
LEADERBOARD_COLUMNS = [f.name for f in LEADERBOARD.fields]
