"""Plain SQL statements of what the catalog's queries return, for DuckDB over the same input tables.

Each constant states in plain SQL what the query of the same name in
``paytally.plans.catalog`` (or the jobs) returns with the default settings, with the
input tables registered as views under their names. The tests run both and compare
the results. The statements share one chain of common table expressions, from the
namespace and the block window down to the deduplicated ledger.
"""

from __future__ import annotations

from paytally.sources.landing import BLOCK_BUCKET_WIDTH
from paytally.settings import (
    DEFAULT_AS_OF,
    DEFAULT_CHAIN_ID,
    DEFAULT_CONTRACT,
    DEFAULT_FINALITY_BUFFER,
    DEFAULT_LATE_AFTER_SECONDS,
    DEFAULT_NAMESPACE,
    DEFAULT_SENDER_PREFIX,
    ROOT_HASH,
)

AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF:%Y-%m-%d %H:%M:%S}'"


def low(expr: str) -> str:
    """ASCII lower-casing, as the library does it."""
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _namespace_ctes(path: str = DEFAULT_NAMESPACE) -> str:
    labels = path.split(".")
    parts, parent = [], f"(SELECT '{ROOT_HASH}' AS h)"
    for i, label in enumerate(reversed(labels), start=1):
        parts.append(f"ns{i} AS (SELECT min(e.namehash) AS h FROM entries e, {parent} p "
                     f"WHERE e.label = '{label}' AND e.parent_hash = p.h)")
        parent = f"ns{i}"
    parts.append(f"ns AS (SELECT h FROM ns{len(labels)})")
    return ",\n".join(parts)


REGISTRY_CTES = f"""
{_namespace_ctes()},
nv AS (
  SELECT entry_hash,
         max(CASE WHEN label = '~wallet' THEN interpreted_data END) AS wallet_note,
         max(CASE WHEN label = '~provider-id' THEN interpreted_data END) AS provider_id_note
  FROM notes WHERE interpreted_data IS NOT NULL AND label IN ('~wallet', '~provider-id')
  GROUP BY entry_hash),
providers AS (
  SELECT e.namehash AS provider_entry_namehash, e.full_name AS provider_entry_name,
         {low('nv.wallet_note')} AS wallet_address, nv.provider_id_note AS provider_id
  FROM entries e JOIN nv ON nv.entry_hash = e.namehash, ns
  WHERE e.parent_hash = ns.h AND nv.wallet_note IS NOT NULL AND nv.provider_id_note IS NOT NULL),
senders AS (
  SELECT {low('tba')} AS tba, max(full_name) AS full_name
  FROM entries WHERE tba IS NOT NULL AND prefix(full_name, '{DEFAULT_SENDER_PREFIX}')
  GROUP BY 1),
accounts AS (
  SELECT tba, full_name, namehash FROM (
    SELECT {low('tba')} AS tba, full_name, namehash,
           row_number() OVER (PARTITION BY {low('tba')} ORDER BY full_name DESC, namehash DESC) AS rn
    FROM entries WHERE tba IS NOT NULL) WHERE rn = 1)"""

HEAD_CTES = f"""
polls AS (
  SELECT poll_id, chain_id, http_status, j,
         http_status = 200 AND json_type(j) = 'OBJECT'
           AND coalesce(json_type(j, '$.error'), 'NULL') = 'NULL'
           AND coalesce(json_type(j, '$.result') = 'VARCHAR', false)
           AND coalesce(regexp_full_match(json_extract_string(j, '$.result'), '0x[0-9a-fA-F]+'), false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM head_responses)),
heads AS (
  SELECT chain_id,
         max(CASE WHEN valid THEN try_cast(json_extract_string(j, '$.result') AS BIGINT) END) AS head_block,
         count_if(valid) AS valid_polls, count_if(NOT valid) AS rejected_polls
  FROM polls GROUP BY chain_id),
head AS (SELECT head_block AS h FROM heads WHERE chain_id = {DEFAULT_CHAIN_ID}),
cur AS (SELECT coalesce(max(last_processed_block), 0) AS c FROM block_cursor),
win AS (SELECT cur.c + 1 AS lo, head.h - {DEFAULT_FINALITY_BUFFER} AS hi, cur.c AS c, head.h AS h FROM cur, head)"""

TRANSFER_CTES = f"""
tt AS (
  SELECT *, CASE WHEN regexp_full_match(blockNumber, '[0-9]+') THEN try_cast(blockNumber AS BIGINT) END
              AS block_number,
         {low('"from"')} AS from_address, {low('"to"')} AS to_address
  FROM transfers),
tracked AS (
  SELECT * FROM tt
  WHERE chain_id = {DEFAULT_CHAIN_ID} AND {low('contract')} = '{DEFAULT_CONTRACT}' AND block_number IS NOT NULL),
touching AS (
  SELECT DISTINCT ON (seq) * FROM tracked
  WHERE to_address IN (SELECT wallet_address FROM providers)
     OR from_address IN (SELECT wallet_address FROM providers))"""


def _chain(lo: str, hi: str, stored: str = "stored_ledger", scan: str | None = None,
           senders: str = "senders") -> str:
    """Candidate CTEs for blocks ``lo``..``hi`` (SQL expressions over ``win``), deduplicated against ``stored``."""
    scan = scan or f"SELECT t.* FROM touching t, win WHERE t.block_number BETWEEN {lo} AND {hi}"
    return f"""
scan AS ({scan}),
incoming AS (
  SELECT s.*, p.provider_entry_namehash, p.provider_entry_name, p.provider_id
  FROM scan s JOIN providers p ON s.to_address = p.wallet_address),
verified AS (
  SELECT i.*, se.full_name AS from_entry_name FROM incoming i JOIN {senders} se ON i.from_address = se.tba),
normalized AS (
  SELECT seq, provider_entry_namehash, hash AS tx_hash, block_number,
         CASE WHEN regexp_full_match(timeStamp, '[0-9]+') AND try_cast(timeStamp AS BIGINT) <= 253402300799
              THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(timeStamp AS BIGINT)) END AS timestamp,
         {low('"from"')} AS from_address, from_entry_name, {low('"to"')} AS to_address,
         provider_id AS to_provider_id, provider_entry_name,
         CASE WHEN regexp_full_match(value, '[0-9]{{1,20}}')
              THEN CAST(try_cast(value AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS value_usdc,
         CASE WHEN regexp_full_match(gasUsed, '[0-9]+') THEN try_cast(gasUsed AS BIGINT) END AS gas_used
  FROM verified),
validated AS (
  SELECT *, CASE
      WHEN tx_hash IS NULL OR length(tx_hash) > 66 THEN 'bad_hash'
      WHEN from_address IS NULL OR to_address IS NULL OR length(from_address) > 42 OR length(to_address) > 42
        THEN 'bad_address'
      WHEN value_usdc IS NULL THEN 'bad_value'
      WHEN block_number IS NULL OR timestamp IS NULL THEN 'bad_time'
      WHEN from_entry_name IS NULL OR provider_entry_name IS NULL THEN 'missing_name'
    END AS reason
  FROM normalized),
accepted AS (SELECT * FROM validated WHERE reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY block_number, seq, provider_entry_namehash) AS rn
  FROM accepted),
added AS (
  SELECT tx_hash, block_number, timestamp, from_address, from_entry_name, to_address, to_provider_id,
         provider_entry_name, value_usdc, gas_used, {AS_OF} AS created_at, {AS_OF} AS updated_at,
         seq, provider_entry_namehash
  FROM ranked r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM {stored} s WHERE s.tx_hash = r.tx_hash))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)


RUN_CTES = _with(REGISTRY_CTES, HEAD_CTES, TRANSFER_CTES, _chain("win.lo", "win.hi"))
FIRST_RUN_CTES = _with("empty_ledger AS (SELECT * FROM stored_ledger WHERE false)", REGISTRY_CTES, HEAD_CTES,
                       TRANSFER_CTES, _chain("1", "win.hi", stored="empty_ledger"))

LEDGER_COLS = ("tx_hash, block_number, timestamp, from_address, from_entry_name, to_address, to_provider_id, "
               "provider_entry_name, value_usdc, gas_used, created_at, updated_at")


def _stats_cte(name: str, ledger: str) -> str:
    return f"""
{name} AS (
  SELECT {low('to_address')} AS to_address, count(*) AS tx_count,
         CAST(sum(value_usdc) AS DECIMAL(20,6)) AS total_usdc,
         count(DISTINCT {low('from_address')}) AS unique_senders,
         min(timestamp) AS first_tx, max(timestamp) AS last_tx
  FROM {ledger} GROUP BY 1)"""


CONFORMED_CTE = f"""
conformed AS (
  SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
         coalesce(total_usdc_received, 0)::DECIMAL(20,6) AS total_usdc_received,
         coalesce(transaction_count, 0)::BIGINT AS transaction_count,
         coalesce(unique_sender_count, 0)::BIGINT AS unique_sender_count,
         first_transaction_at, last_transaction_at,
         coalesce(created_at, {AS_OF}) AS created_at, coalesce(updated_at, {AS_OF}) AS updated_at
  FROM stored_leaderboard)"""

SEEDED_CTE = f"""
seeded AS (
  SELECT * FROM conformed
  UNION ALL
  SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address,
         0::DECIMAL(20,6), 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, {AS_OF}, {AS_OF}
  FROM providers p
  WHERE NOT EXISTS (SELECT 1 FROM conformed c WHERE c.provider_entry_namehash = p.provider_entry_namehash))"""


def _refreshed_cte(base: str, stats: str, name: str = "refreshed") -> str:
    return f"""
{name} AS (
  SELECT b.provider_entry_namehash, b.provider_entry_name, b.provider_id, b.wallet_address,
         CASE WHEN s.to_address IS NOT NULL THEN s.total_usdc ELSE b.total_usdc_received END AS total_usdc_received,
         CASE WHEN s.to_address IS NOT NULL THEN s.tx_count ELSE b.transaction_count END AS transaction_count,
         CASE WHEN s.to_address IS NOT NULL THEN s.unique_senders ELSE b.unique_sender_count END
           AS unique_sender_count,
         CASE WHEN s.to_address IS NOT NULL THEN s.first_tx ELSE b.first_transaction_at END AS first_transaction_at,
         CASE WHEN s.to_address IS NOT NULL THEN s.last_tx ELSE b.last_transaction_at END AS last_transaction_at,
         b.created_at,
         CASE WHEN s.to_address IS NOT NULL THEN {AS_OF} ELSE b.updated_at END AS updated_at,
         s.to_address IS NOT NULL AS matched
  FROM {base} b LEFT JOIN {stats} s ON {low('b.wallet_address')} = s.to_address)"""


LB_COLS = ("provider_entry_namehash, provider_entry_name, provider_id, wallet_address, total_usdc_received, "
           "transaction_count, unique_sender_count, first_transaction_at, last_transaction_at, created_at, "
           "updated_at")

REFRESH_CTES = _with(REGISTRY_CTES, CONFORMED_CTE, SEEDED_CTE, _stats_cte("wstats", "stored_ledger"),
                     _refreshed_cte("seeded", "wstats"))

AFTER_RUN_CTES = (RUN_CTES + "," + f"""
ledger_after AS (SELECT {LEDGER_COLS} FROM stored_ledger UNION ALL SELECT {LEDGER_COLS} FROM added)""".strip("\n")
                  + "," + CONFORMED_CTE.strip("\n") + "," + SEEDED_CTE.strip("\n") + ","
                  + _stats_cte("wstats", "ledger_after").strip("\n") + ","
                  + _refreshed_cte("seeded", "wstats").strip("\n"))

# --- the statements -------------------------------------------------------------------

REGISTRY_SCAN = f"""
WITH nv AS (
  SELECT entry_hash,
         max(CASE WHEN label = '~wallet' THEN interpreted_data END) AS wallet_note,
         max(CASE WHEN label = '~provider-id' THEN interpreted_data END) AS provider_id_note
  FROM notes WHERE interpreted_data IS NOT NULL GROUP BY entry_hash)
SELECT e.namehash, e.parent_hash, e.label, e.full_name, e.tba, nv.wallet_note, nv.provider_id_note
FROM entries e LEFT JOIN nv ON nv.entry_hash = e.namehash"""

NAMESPACE_RESOLVE = _with(_namespace_ctes()) + f"""
SELECT '{DEFAULT_NAMESPACE}' AS namespace, h AS namehash, {len(DEFAULT_NAMESPACE.split('.'))}::BIGINT AS depth FROM ns"""

PROVIDER_DIRECTORY = _with(REGISTRY_CTES) + "\nSELECT * FROM providers"
SENDER_ALLOWLIST = _with(REGISTRY_CTES) + "\nSELECT * FROM senders"
ACCOUNT_LOOKUP = _with(REGISTRY_CTES) + "\nSELECT * FROM accounts"

REGISTRY_PATHS = f"""
WITH RECURSIVE walk AS (
  SELECT namehash, full_name, parent_hash AS nxt, label AS rname, 1::BIGINT AS depth, [namehash] AS visited
  FROM entries
  UNION ALL
  SELECT w.namehash, w.full_name, p.parent_hash, w.rname || '.' || p.label, w.depth + 1,
         list_append(w.visited, p.namehash)
  FROM walk w JOIN entries p ON p.namehash = w.nxt
  WHERE w.nxt <> '{ROOT_HASH}' AND NOT list_contains(w.visited, w.nxt)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY namehash ORDER BY depth DESC) = 1)
SELECT namehash, depth, rname AS resolved_name, nxt = '{ROOT_HASH}' AS reaches_root,
       (nxt = '{ROOT_HASH}' AND rname = full_name) AS name_matches
FROM last"""

TBA_CONFLICTS = f"""
SELECT {low('tba')} AS tba, count(*) AS entry_count, list_sort(list_distinct(list(full_name))) AS names,
       max(full_name) AS chosen_name,
       max(CASE WHEN prefix(full_name, '{DEFAULT_SENDER_PREFIX}') THEN full_name END) AS allowed_name
FROM entries WHERE tba IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

SHARED_WALLETS = _with(REGISTRY_CTES) + """
SELECT wallet_address, count(*) AS provider_count, list_sort(list(provider_entry_name)) AS provider_names
FROM providers GROUP BY 1 HAVING count(*) >= 2"""

CHAIN_HEAD = _with(HEAD_CTES) + "\nSELECT chain_id, head_block, valid_polls, rejected_polls FROM heads"

BLOCK_WINDOW = _with(HEAD_CTES) + f"""
SELECT lo AS from_block, hi AS to_block, c >= h - {DEFAULT_FINALITY_BUFFER} AS is_empty FROM win"""

SYNC_LAG = _with(HEAD_CTES) + f"""
SELECT {DEFAULT_CHAIN_ID}::BIGINT AS chain_id, h AS head_block, c AS cursor, h - {DEFAULT_FINALITY_BUFFER} AS safe_block,
       greatest(h - {DEFAULT_FINALITY_BUFFER} - c, 0) AS blocks_behind FROM win"""

TRANSFER_SCAN = RUN_CTES + """
SELECT seq, hash, block_number, timeStamp, "from", "to", value, gasUsed, contract, chain_id, landed_at FROM scan"""

INCOMING_TRANSFERS = RUN_CTES + """
SELECT seq, provider_entry_namehash, hash, block_number, "from", "to", value, provider_entry_name, provider_id
FROM incoming"""

VERIFIED_PAYMENTS = RUN_CTES + """
SELECT seq, provider_entry_namehash, hash, block_number, "from", "to", value, provider_entry_name, provider_id,
       from_entry_name
FROM verified"""

UNVERIFIED_INCOMING = RUN_CTES + """
SELECT i.seq, i.provider_entry_namehash, i.hash, i."from", i.provider_entry_name, i.value,
       CASE WHEN i.from_address IN (SELECT tba FROM accounts) THEN 'other_account' ELSE 'unknown_sender' END AS reason
FROM incoming i WHERE i.from_address NOT IN (SELECT tba FROM senders)"""

PAYMENT_NORMALIZE = RUN_CTES + "\nSELECT * FROM normalized"

LEDGER_VALIDATE = RUN_CTES + """
SELECT seq, provider_entry_namehash, tx_hash, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason
FROM validated"""

LEDGER_DEDUP = RUN_CTES + f"\nSELECT {LEDGER_COLS} FROM added"

HASH_COLLISIONS = RUN_CTES + """,
idents AS (
  SELECT tx_hash, block_number, from_address, to_address, value_usdc,
         min((block_number, seq, provider_entry_namehash)) AS k
  FROM accepted GROUP BY ALL),
per_hash AS (
  SELECT tx_hash, count(*) AS transfer_count, sum(value_usdc) AS total,
         arg_min(value_usdc, k) AS kept_value, min(k) AS kept_k
  FROM idents GROUP BY tx_hash HAVING count(*) >= 2)
SELECT tx_hash, transfer_count, kept_k[2]::BIGINT AS kept_seq, CAST(total - kept_value AS DECIMAL(20,6)) AS lost_usdc
FROM per_hash"""

PENDING_TRANSFERS = _with(REGISTRY_CTES, HEAD_CTES, TRANSFER_CTES) + f"""
SELECT t.seq, t.hash, t.block_number, t.block_number - (win.h - {DEFAULT_FINALITY_BUFFER}) AS blocks_past_safe
FROM touching t, win WHERE t.block_number > win.h - {DEFAULT_FINALITY_BUFFER}"""

LATE_ARRIVALS = f"""
WITH t AS (
  SELECT DISTINCT ON (seq) seq, hash, try_cast(blockNumber AS BIGINT) AS block_number,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(try_cast(timeStamp AS BIGINT)) AS block_time, landed_at
  FROM transfers
  WHERE chain_id = {DEFAULT_CHAIN_ID} AND {low('contract')} = '{DEFAULT_CONTRACT}'
    AND regexp_full_match(blockNumber, '[0-9]+') AND regexp_full_match(timeStamp, '[0-9]+')
    AND try_cast(blockNumber AS BIGINT) IS NOT NULL AND try_cast(timeStamp AS BIGINT) <= 253402300799)
SELECT seq, hash, block_number, block_time, landed_at,
       floor((epoch_us(landed_at) - epoch_us(block_time)) / 1000000)::BIGINT AS lateness_seconds
FROM t WHERE floor((epoch_us(landed_at) - epoch_us(block_time)) / 1000000) > {DEFAULT_LATE_AFTER_SECONDS}"""

PAYMENTS_BY_PROVIDER = FIRST_RUN_CTES + "," + _stats_cte("wstats", "added").strip("\n") + """
SELECT p.provider_entry_namehash, p.provider_entry_name, p.provider_id,
       coalesce(s.total_usdc, 0)::DECIMAL(20,6) AS total_usdc_received,
       coalesce(s.tx_count, 0)::BIGINT AS transaction_count,
       coalesce(s.unique_senders, 0)::BIGINT AS unique_sender_count
FROM providers p LEFT JOIN wstats s ON p.wallet_address = s.to_address
ORDER BY total_usdc_received DESC, p.provider_entry_namehash"""

INGEST_FUNNEL = RUN_CTES + """,
fetched AS (
  SELECT p.provider_entry_namehash, count(*) AS n FROM scan s JOIN providers p
    ON p.wallet_address = s.to_address OR p.wallet_address = s.from_address GROUP BY 1),
c_in AS (SELECT provider_entry_namehash, count(*) AS n FROM incoming GROUP BY 1),
c_ver AS (SELECT provider_entry_namehash, count(*) AS n FROM verified GROUP BY 1),
c_acc AS (SELECT provider_entry_namehash, count(*) AS n FROM accepted GROUP BY 1),
c_add AS (SELECT provider_entry_namehash, count(*) AS n FROM added GROUP BY 1)
SELECT p.provider_entry_namehash, coalesce(f.n, 0) AS fetched, coalesce(i.n, 0) AS incoming,
       coalesce(v.n, 0) AS verified, coalesce(a.n, 0) AS accepted, coalesce(d.n, 0) AS added
FROM providers p
LEFT JOIN fetched f USING (provider_entry_namehash) LEFT JOIN c_in i USING (provider_entry_namehash)
LEFT JOIN c_ver v USING (provider_entry_namehash) LEFT JOIN c_acc a USING (provider_entry_namehash)
LEFT JOIN c_add d USING (provider_entry_namehash)"""

WALLET_STATS = _with(_stats_cte("wstats", "stored_ledger")) + "\nSELECT * FROM wstats"

WALLET_TOTALS = _with(REGISTRY_CTES, _stats_cte("wstats", "stored_ledger")) + """
SELECT w.wallet_address, coalesce(s.tx_count, 0) AS tx_count, coalesce(s.total_usdc, 0)::DECIMAL(20,6) AS total_usdc,
       coalesce(s.unique_senders, 0) AS unique_senders, s.first_tx, s.last_tx
FROM (SELECT DISTINCT wallet_address FROM providers) w LEFT JOIN wstats s ON s.to_address = w.wallet_address"""

WALLET_CURSORS = _with(REGISTRY_CTES) + f"""
SELECT w.wallet_address, coalesce(max(l.block_number) + 1, 0)::BIGINT AS from_block
FROM (SELECT DISTINCT wallet_address FROM providers) w
LEFT JOIN stored_ledger l ON {low('l.to_address')} = w.wallet_address
GROUP BY w.wallet_address"""

ADDRESS_NORMALIZE = f"""
SELECT tx_hash, {low('from_address')} AS from_address, {low('to_address')} AS to_address,
       (from_address <> {low('from_address')} OR to_address <> {low('to_address')}) AS changed
FROM stored_ledger"""

RECENT_PAYMENTS = f"SELECT {LEDGER_COLS} FROM stored_ledger ORDER BY timestamp DESC, tx_hash LIMIT 10"

SCHEMA_CONFORM = _with(CONFORMED_CTE) + "\nSELECT * FROM conformed"

LEADERBOARD_SEED = _with(REGISTRY_CTES, CONFORMED_CTE, SEEDED_CTE) + "\nSELECT * FROM seeded"

LEADERBOARD_REFRESH = REFRESH_CTES + "\nSELECT * FROM refreshed"

LEADERBOARD_RANKED = REFRESH_CTES + """
SELECT provider_entry_namehash, provider_entry_name, provider_id, total_usdc_received, transaction_count,
       unique_sender_count
FROM refreshed ORDER BY total_usdc_received DESC, provider_entry_namehash"""

ACTIVE_PROVIDERS = REFRESH_CTES + """
SELECT provider_entry_namehash, provider_entry_name, wallet_address, transaction_count, total_usdc_received,
       unique_sender_count
FROM refreshed WHERE transaction_count > 0 ORDER BY total_usdc_received DESC, provider_entry_namehash"""

STALE_PROVIDERS = REFRESH_CTES + f"""
SELECT provider_entry_namehash, provider_id, wallet_address, last_transaction_at,
       floor((epoch_us({AS_OF}) - epoch_us(last_transaction_at)) / 1000000)::BIGINT AS time_since_last_tx_seconds
FROM refreshed WHERE last_transaction_at < {AS_OF} - INTERVAL 24 HOUR
ORDER BY last_transaction_at, provider_entry_namehash"""

REFRESH_REPORT = REFRESH_CTES + """
SELECT provider_entry_namehash, provider_entry_name, transaction_count,
       CAST(round(total_usdc_received, 2) AS DECIMAL(38,2))::VARCHAR AS amount
FROM refreshed WHERE matched"""

LEADERBOARD_UPSERT = _with(REGISTRY_CTES, CONFORMED_CTE, _stats_cte("wstats", "stored_ledger")) + f""",
paid AS (
  SELECT p.*, s.tx_count, s.total_usdc, s.unique_senders, s.first_tx, s.last_tx
  FROM providers p JOIN wstats s ON s.to_address = p.wallet_address WHERE s.tx_count > 0)
SELECT c.provider_entry_namehash, c.provider_entry_name, c.provider_id, c.wallet_address,
       coalesce(p.total_usdc, c.total_usdc_received) AS total_usdc_received,
       coalesce(p.tx_count, c.transaction_count) AS transaction_count,
       coalesce(p.unique_senders, c.unique_sender_count) AS unique_sender_count,
       CASE WHEN p.provider_entry_namehash IS NOT NULL THEN p.first_tx ELSE c.first_transaction_at END
         AS first_transaction_at,
       CASE WHEN p.provider_entry_namehash IS NOT NULL THEN p.last_tx ELSE c.last_transaction_at END
         AS last_transaction_at,
       c.created_at,
       CASE WHEN p.provider_entry_namehash IS NOT NULL THEN {AS_OF} ELSE c.updated_at END AS updated_at
FROM conformed c LEFT JOIN paid p ON p.provider_entry_namehash = c.provider_entry_namehash
UNION ALL
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address, total_usdc, tx_count,
       unique_senders, first_tx, last_tx, {AS_OF}, {AS_OF}
FROM paid p WHERE NOT EXISTS (SELECT 1 FROM conformed c WHERE c.provider_entry_namehash = p.provider_entry_namehash)"""

LEADERBOARD_AUDIT = _with(CONFORMED_CTE, _stats_cte("wstats", "stored_ledger")) + f""",
j AS (
  SELECT c.*, coalesce(s.total_usdc, 0)::DECIMAL(20,6) AS lt, coalesce(s.tx_count, 0) AS lc,
         coalesce(s.unique_senders, 0) AS ls,
         (c.first_transaction_at IS NOT DISTINCT FROM s.first_tx AND c.last_transaction_at IS NOT DISTINCT FROM s.last_tx)
           AS times_match
  FROM conformed c LEFT JOIN wstats s ON s.to_address = {low('c.wallet_address')})
SELECT provider_entry_namehash, total_usdc_received AS stored_total, lt AS ledger_total,
       transaction_count AS stored_count, lc AS ledger_count, unique_sender_count AS stored_senders,
       ls AS ledger_senders, times_match
FROM j WHERE total_usdc_received <> lt OR transaction_count <> lc OR unique_sender_count <> ls OR NOT times_match"""

WALLET_DRIFT = _with(REGISTRY_CTES) + f"""
SELECT l.provider_entry_namehash, l.provider_entry_name, {low('l.wallet_address')} AS stored_wallet,
       p.wallet_address AS current_wallet,
       CASE WHEN p.provider_entry_namehash IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM stored_leaderboard l LEFT JOIN providers p ON p.provider_entry_namehash = l.provider_entry_namehash
WHERE p.provider_entry_namehash IS NULL OR p.wallet_address <> {low('l.wallet_address')}"""

DEPLOYMENT_STATUS = """
SELECT (SELECT count(*) FROM stored_leaderboard) AS provider_count,
       coalesce((SELECT max(last_processed_block) FROM block_cursor), 0) AS last_processed_block,
       (SELECT arg_max(updated_at, last_processed_block) FROM block_cursor) AS cursor_updated_at"""

RUN_HEALTH = """
SELECT count(*) AS total_runs, count_if(ok) AS successful_runs, count_if(NOT ok) AS failed_runs,
       max(started_at) AS last_run_at, max(started_at) FILTER (WHERE ok) AS last_successful_run_at,
       (SELECT CASE WHEN NOT ok THEN error END FROM runs WHERE ok IS NOT NULL ORDER BY run_id DESC LIMIT 1)
         AS last_error
FROM runs"""

RUN_OVERLAPS = """
SELECT b.run_id, count(*) AS overlapping_runs,
       max(floor((epoch_us(a.finished_at) - epoch_us(b.started_at)) / 1000000))::BIGINT AS max_overlap_seconds
FROM runs b JOIN runs a
  ON (a.started_at < b.started_at OR (a.started_at = b.started_at AND a.run_id < b.run_id))
 AND a.finished_at IS NOT NULL AND a.finished_at > b.started_at
GROUP BY b.run_id"""

RESPONSES_CTE = f"""
r AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM responses),
rc AS (
  SELECT response_id, {low('wallet')} AS wallet, {low('contract')} AS contract, chain_id, from_block, to_block,
         fetched_at, j,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'error'
      WHEN coalesce(json_type(j, '$.status') = 'VARCHAR' AND json_extract_string(j, '$.status') = '1', false) THEN
        CASE WHEN coalesce(json_type(j, '$.result'), 'NULL') IN ('NULL', 'ARRAY') THEN 'ok' ELSE 'error' END
      WHEN coalesce(json_type(j, '$.message') = 'VARCHAR'
                    AND json_extract_string(j, '$.message') = 'No transactions found', false) THEN 'empty'
      WHEN coalesce(json_type(j, '$.message') = 'VARCHAR'
                    AND contains(json_extract_string(j, '$.message'), 'rate limit'), false) THEN 'rate_limited'
      ELSE 'error'
    END AS outcome
  FROM r)"""

RESPONSE_CLASSIFY = _with(RESPONSES_CTE) + """
SELECT response_id, wallet, from_block, to_block, outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(j, '$.result'), 0) ELSE 0 END::BIGINT AS n_transfers
FROM rc"""

FAILED_RANGES_CTES = _with(RESPONSES_CTE) + f""",
tr AS (SELECT * FROM rc WHERE contract = '{DEFAULT_CONTRACT}' AND chain_id = {DEFAULT_CHAIN_ID}),
ranges AS (
  SELECT wallet, from_block, to_block, count(*) AS attempts,
         arg_max(outcome, (fetched_at, response_id)) AS reason
  FROM tr GROUP BY 1, 2, 3),
owed AS (
  SELECT * FROM ranges g WHERE NOT EXISTS (
    SELECT 1 FROM tr o WHERE o.outcome IN ('ok', 'empty') AND o.wallet = g.wallet
      AND o.from_block <= g.from_block AND o.to_block >= g.to_block))"""

FAILED_RANGES = FAILED_RANGES_CTES + "\nSELECT wallet, from_block, to_block, reason, attempts FROM owed"

FETCH_PLAN = (FAILED_RANGES_CTES + "," + REGISTRY_CTES.strip("\n") + "," + HEAD_CTES.strip("\n") + """
SELECT DISTINCT p.wallet_address AS wallet, win.lo AS from_block, win.hi AS to_block, 'window' AS reason
FROM providers p, win WHERE win.c < win.h - """ + str(DEFAULT_FINALITY_BUFFER) + """
UNION ALL
SELECT o.wallet, o.from_block, o.to_block, 'owed' FROM owed o
WHERE o.wallet IN (SELECT wallet_address FROM providers)""")

RESPONSE_LANDING = _with(RESPONSES_CTE) + """,
elems AS (
  SELECT rc.response_id, r.chain_id, unnest(range(json_array_length(rc.j, '$.result')::BIGINT)) AS position, rc.j
  FROM rc JOIN responses r USING (response_id) WHERE rc.outcome = 'ok')
SELECT response_id, position::BIGINT AS position,
       json_extract_string(j, '$.result[' || position || '].hash') AS hash,
       json_extract_string(j, '$.result[' || position || '].blockNumber') AS blockNumber,
       json_extract_string(j, '$.result[' || position || '].timeStamp') AS timeStamp,
       json_extract_string(j, '$.result[' || position || '].from') AS "from",
       json_extract_string(j, '$.result[' || position || '].to') AS "to",
       json_extract_string(j, '$.result[' || position || '].value') AS value,
       json_extract_string(j, '$.result[' || position || '].gasUsed') AS gasUsed,
       json_extract_string(j, '$.result[' || position || '].contractAddress') AS contract,
       chain_id
FROM elems"""

# --- jobs: the state each leaves, computed in one batch --------------------------------

INCREMENTAL_RUN = AFTER_RUN_CTES + f"""
SELECT {LEDGER_COLS} FROM ledger_after"""

LEDGER_APPEND = INCREMENTAL_RUN
INCREMENTAL_RESTART = INCREMENTAL_RUN
STORE_COMPACT = INCREMENTAL_RUN

INCREMENTAL_LEADERBOARD = AFTER_RUN_CTES + f"""
SELECT {LB_COLS} FROM refreshed"""

LEDGER_REBUILD = FIRST_RUN_CTES + f"\nSELECT {LEDGER_COLS} FROM added"

BACKFILL_RUN = _with(REGISTRY_CTES, HEAD_CTES, TRANSFER_CTES, _chain("9000000", "11592000")) + f"""
SELECT {LEDGER_COLS} FROM added"""

CURSOR_ADVANCE = _with(HEAD_CTES) + f""",
stored AS (SELECT arg_max(updated_at, last_processed_block) AS u FROM block_cursor)
SELECT CASE WHEN lo <= hi THEN greatest(c, hi) ELSE c END AS last_processed_block,
       CASE WHEN (lo <= hi AND hi > c) OR stored.u IS NULL THEN {AS_OF} ELSE stored.u END AS updated_at
FROM win, stored"""

ADDRESS_REPAIR = _with(CONFORMED_CTE, f"""
repaired AS (
  SELECT tx_hash, block_number, timestamp, {low('from_address')} AS from_address, {low('to_address')} AS to_address,
         value_usdc FROM stored_ledger)""", _stats_cte("wstats", "repaired"), f"""
lowered AS (
  SELECT provider_entry_namehash, provider_entry_name, provider_id, {low('wallet_address')} AS wallet_address,
         total_usdc_received, transaction_count, unique_sender_count, first_transaction_at, last_transaction_at,
         created_at, updated_at FROM conformed)""", _refreshed_cte("lowered", "wstats")) + f"""
SELECT {LB_COLS} FROM refreshed"""

FRESH_START = _with(CONFORMED_CTE) + f"""
SELECT provider_entry_namehash, provider_entry_name, provider_id, wallet_address, 0::DECIMAL(20,6) AS total_usdc_received,
       0::BIGINT AS transaction_count, 0::BIGINT AS unique_sender_count, NULL::TIMESTAMP AS first_transaction_at,
       NULL::TIMESTAMP AS last_transaction_at, created_at, {AS_OF} AS updated_at
FROM conformed"""

TRANSFER_LANDING = f"""
SELECT DISTINCT ON (seq) seq, hash, blockNumber, timeStamp, "from", "to", value, gasUsed, contract, chain_id,
       landed_at, try_cast(blockNumber AS BIGINT) AS block_number,
       translate("from", 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS from_address,
       translate("to", 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS to_address,
       floor(try_cast(blockNumber AS BIGINT) / {BLOCK_BUCKET_WIDTH})::BIGINT AS block_bucket
FROM transfers WHERE regexp_full_match(blockNumber, '[0-9]+') AND try_cast(blockNumber AS BIGINT) IS NOT NULL"""

WALLET_INCREMENTAL_RUN = _with(REGISTRY_CTES, TRANSFER_CTES, f"""
wcur AS (
  SELECT w.wallet_address, coalesce(max(l.block_number) + 1, 0) AS fb
  FROM (SELECT DISTINCT wallet_address FROM providers) w
  LEFT JOIN stored_ledger l ON {low('l.to_address')} = w.wallet_address GROUP BY 1),
cand AS (SELECT DISTINCT ON (seq) * FROM tracked)""", _chain(
    "0", "0", scan="SELECT c.* FROM cand c JOIN wcur ON c.to_address = wcur.wallet_address AND c.block_number >= wcur.fb",
    senders="accounts")) + f"""
SELECT {LEDGER_COLS} FROM added"""

ARRIVAL_RUN = _with(REGISTRY_CTES, HEAD_CTES, TRANSFER_CTES, _chain("", "", scan="""
  SELECT t.* FROM touching t, win
  WHERE t.block_number BETWEEN 1 AND win.hi
    AND (t.block_number > win.c OR t.landed_at > (SELECT arg_max(updated_at, last_processed_block) FROM block_cursor))""")) + f"""
SELECT {LEDGER_COLS} FROM stored_ledger UNION ALL SELECT {LEDGER_COLS} FROM added"""

RESPONSE_RUN = _with(RESPONSES_CTE, f"""
asked AS (SELECT * FROM rc WHERE contract = '{DEFAULT_CONTRACT}' AND chain_id = {DEFAULT_CHAIN_ID}),
places AS (
  SELECT response_id, wallet, j, unnest(range(json_array_length(j, '$.result')::BIGINT)) AS position
  FROM asked WHERE outcome = 'ok'),
items AS (SELECT response_id, wallet, position, json_extract(j, '$.result[' || position || ']') AS e FROM places),
answered AS (
  SELECT (response_id, position) AS seq, wallet, json_extract_string(e, '$.hash') AS hash,
         json_extract_string(e, '$.blockNumber') AS blockNumber, json_extract_string(e, '$.timeStamp') AS timeStamp,
         json_extract_string(e, '$.from') AS "from", json_extract_string(e, '$.to') AS "to",
         json_extract_string(e, '$.value') AS value, json_extract_string(e, '$.gasUsed') AS gasUsed,
         {low("json_extract_string(e, '$.from')")} AS from_address, {low("json_extract_string(e, '$.to')")} AS to_address,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.blockNumber'), '[0-9]+')
              THEN try_cast(json_extract_string(e, '$.blockNumber') AS BIGINT) END AS block_number
  FROM items)""", REGISTRY_CTES, HEAD_CTES, _chain("", "", scan="""
  SELECT a.* FROM answered a, win
  WHERE a.to_address = a.wallet AND a.block_number BETWEEN 1 AND win.hi
    AND (a.block_number > win.c OR EXISTS (
      SELECT 1 FROM asked f WHERE f.outcome NOT IN ('ok', 'empty') AND f.wallet = a.wallet
        AND a.block_number BETWEEN f.from_block AND f.to_block))""")) + f"""
SELECT {LEDGER_COLS} FROM stored_ledger UNION ALL SELECT {LEDGER_COLS} FROM added"""

NET_RECEIVED = FIRST_RUN_CTES + """,
pairs AS (SELECT DISTINCT to_address AS wallet, from_address AS payer FROM added),
returns AS (
  SELECT DISTINCT hash, block_number, from_address AS wallet, to_address AS payer,
         CASE WHEN regexp_full_match(value, '[0-9]{1,20}') THEN CAST(value AS DECIMAL(38,0)) * 0.000001 END AS usdc
  FROM tracked, win WHERE block_number BETWEEN 1 AND win.hi),
back AS (
  SELECT wallet, sum(usdc) AS usdc, count(DISTINCT payer) AS payers
  FROM returns JOIN pairs USING (wallet, payer) WHERE usdc > 0 GROUP BY 1),
got AS (SELECT to_address AS wallet, sum(value_usdc) AS usdc FROM added GROUP BY 1)
SELECT p.provider_entry_namehash, coalesce(g.usdc, 0)::DECIMAL(38,6) AS received_usdc, coalesce(b.usdc, 0)::DECIMAL(38,6) AS returned_usdc,
       (coalesce(g.usdc, 0) - coalesce(b.usdc, 0))::DECIMAL(38,6) AS net_usdc, coalesce(b.payers, 0) AS payers_returned
FROM providers p LEFT JOIN got g ON g.wallet = p.wallet_address LEFT JOIN back b ON b.wallet = p.wallet_address"""

LEDGER_RECONCILE = _with(TRANSFER_CTES.split("touching AS")[0].rstrip(",\n "), f"""
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{{1,20}}') THEN CAST(CAST(value AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS usdc
  FROM tracked),
fitting AS (
  SELECT l.tx_hash, bool_or(a.usdc = l.value_usdc) AS exact, arg_min(a.usdc, a.seq) FILTER (WHERE a.usdc IS NOT NULL) AS usdc
  FROM stored_ledger l JOIN amounts a ON a.hash = l.tx_hash AND a.block_number = l.block_number
    AND a.from_address = {low('l.from_address')} AND a.to_address = {low('l.to_address')}
  GROUP BY 1)""") + """
SELECT l.tx_hash,
       CASE WHEN l.tx_hash NOT IN (SELECT hash FROM tracked) THEN 'absent' WHEN f.exact THEN 'match'
            WHEN f.tx_hash IS NOT NULL THEN 'amount' ELSE 'other' END AS status,
       l.value_usdc AS stored_usdc, CASE WHEN f.exact THEN l.value_usdc ELSE f.usdc END AS landed_usdc
FROM stored_ledger l LEFT JOIN fitting f USING (tx_hash)"""

PAYER_STORE = AFTER_RUN_CTES + f"""
SELECT {low('to_address')} AS to_address, {low('from_address')} AS from_address, count(*) AS payments,
       sum(value_usdc)::DECIMAL(38,6) AS total_usdc, min(timestamp) AS first_tx, max(timestamp) AS last_tx
FROM ledger_after GROUP BY 1, 2"""

SPENDING_TREE = AFTER_RUN_CTES.replace("WITH", "WITH RECURSIVE", 1) + f""",
paid AS (
  SELECT a.namehash AS owner, {low('l.from_address')} AS payer, {low('l.to_address')} AS wallet, l.value_usdc
  FROM ledger_after l JOIN accounts a ON a.tba = {low('l.from_address')}),
up AS (
  SELECT DISTINCT owner, owner AS above FROM paid
  UNION
  SELECT up.owner, p.namehash FROM up JOIN entries e ON e.namehash = up.above JOIN entries p ON p.namehash = e.parent_hash)
SELECT e.namehash, e.full_name, coalesce(sum(value_usdc) FILTER (WHERE owner = above), 0)::DECIMAL(38,6) AS own_usdc,
       sum(value_usdc)::DECIMAL(38,6) AS spent_usdc, count(*) AS payments, count(DISTINCT payer) AS payers,
       count(DISTINCT wallet) AS wallets_paid
FROM paid JOIN up USING (owner) JOIN entries e ON e.namehash = up.above GROUP BY 1, 2"""

LEADERBOARD_HISTORY = AFTER_RUN_CTES + f""",
received AS (
  SELECT p.provider_entry_namehash AS provider, l.timestamp::DATE AS day, {low('l.from_address')} AS sender, l.value_usdc
  FROM ledger_after l JOIN providers p ON p.wallet_address = {low('l.to_address')}),
days AS (SELECT DISTINCT day FROM received),
shown AS (
  SELECT r.provider AS provider_entry_namehash, d.day, count(*) FILTER (WHERE r.day = d.day) AS day_count,
         coalesce(sum(value_usdc) FILTER (WHERE r.day = d.day), 0)::DECIMAL(38,6) AS day_usdc,
         count(DISTINCT sender) - count(DISTINCT sender) FILTER (WHERE r.day < d.day) AS new_senders,
         count(*) AS count_to_date, sum(value_usdc)::DECIMAL(38,6) AS usdc_to_date, count(DISTINCT sender) AS senders_to_date
  FROM days d JOIN received r ON r.day <= d.day GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY day ORDER BY usdc_to_date DESC) AS rank FROM shown"""

REJECTED_POLLS = _with(HEAD_CTES) + """,
reasons AS (
  SELECT p.poll_id, h.chain_id, h.http_status, h.body, h.fetched_at,
    CASE
      WHEN h.http_status <> 200 THEN 'http_status'
      WHEN p.j IS NULL OR json_type(p.j) <> 'OBJECT' THEN 'not_json_object'
      WHEN coalesce(json_type(p.j, '$.error'), 'NULL') <> 'NULL' THEN 'error_member'
      WHEN NOT p.valid THEN 'bad_result'
    END AS reason
  FROM polls p JOIN head_responses h USING (poll_id))
SELECT * FROM reasons WHERE reason IS NOT NULL"""

RUN_REJECTS = RUN_CTES + """
SELECT seq, provider_entry_namehash, tx_hash, reason FROM validated WHERE reason IS NOT NULL"""

QUARANTINED_TRANSFERS = """
SELECT DISTINCT * FROM transfers
WHERE NOT regexp_full_match(blockNumber, '[0-9]+') OR try_cast(blockNumber AS BIGINT) IS NULL"""

UNREADABLE_RESPONSES = """
SELECT response_id, wallet, from_block, to_block, body, fetched_at FROM responses
WHERE http_status = 200
  AND (body IS NULL OR NOT json_valid(body) OR json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT')"""
