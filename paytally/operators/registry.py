"""Registry lookups: entries form a name tree, notes attach key/value pairs to entries.

* ``registry_scan``: entries with their wallet and provider-id notes attached.
* ``resolve_namespace``: namehash of a dotted name, walking from the root.
* ``provider_directory``: direct children of the namespace with both notes.
* ``sender_allowlist`` / ``account_lookup``: owner of each entry-owned address.
* ``registry_paths``: every entry's path to the root, with broken or looping chains.
* ``tba_conflicts`` / ``shared_wallets``: addresses claimed by several entries or providers.

Ties resolve deterministically: the highest note value and the highest full name in
binary string order, the lowest namehash per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paytally.functions import ascii_lower
from paytally.operators.joins import bounded_broadcast
from paytally.settings import (
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_NAMESPACE,
    DEFAULT_SENDER_PREFIX,
    PROVIDER_ID_NOTE,
    ROOT_HASH,
    WALLET_NOTE,
)


class NamespaceNotFound(LookupError):
    """A level of a dotted namespace has no entry in the registry."""

    def __init__(self, missing_prefix: str):
        super().__init__(f"namespace level not found in registry: {missing_prefix}")
        self.missing_prefix = missing_prefix


def _note_values(notes: DataFrame) -> DataFrame:
    """Per entry, the highest non-null wallet and provider-id note values."""
    wanted = notes.where(F.col("label").isin(WALLET_NOTE, PROVIDER_ID_NOTE)
                         & F.col("interpreted_data").isNotNull())
    return wanted.groupBy("entry_hash").agg(
        F.max(F.when(F.col("label") == WALLET_NOTE, F.col("interpreted_data"))).alias("wallet_note"),
        F.max(F.when(F.col("label") == PROVIDER_ID_NOTE, F.col("interpreted_data"))).alias("provider_id_note"),
    )


def registry_scan(entries: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per entry with its five columns plus ``wallet_note`` and ``provider_id_note``.

    Note values are kept as stored (no trimming or case change); notes on unknown
    entries and other labels are ignored.
    """
    vals = _note_values(notes)
    return (entries.join(vals, entries.namehash == vals.entry_hash, "left")
            .select("namehash", "parent_hash", "label", "full_name", "tba", "wallet_note", "provider_id_note"))


def resolve_namespace(entries: DataFrame, path: str = DEFAULT_NAMESPACE) -> str:
    """Namehash of a dotted ``path``, walking from the root one label per hop, right to left.

    Each hop takes the entry whose label equals the label exactly and whose parent is the
    current hash, the lowest namehash when several match. Raises ``NamespaceNotFound``
    naming the first missing prefix. Each hop is one small filtered aggregate whose
    single value is collected, as the next hop filters on it.
    """
    labels = path.split(".")
    current = ROOT_HASH
    for depth in range(1, len(labels) + 1):
        label = labels[-depth]
        row = (entries.where((F.col("label") == label) & (F.col("parent_hash") == current))
               .agg(F.min("namehash").alias("h")).first())
        if row is None or row.h is None:
            raise NamespaceNotFound(".".join(labels[-depth:]))
        current = row.h
    return current


def namespace_row(spark: SparkSession, entries: DataFrame, path: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row (namespace, namehash, depth) for a resolved namespace."""
    schema = StructType([StructField("namespace", StringType(), False),
                         StructField("namehash", StringType(), False),
                         StructField("depth", LongType(), False)])
    return spark.createDataFrame([(path, resolve_namespace(entries, path), len(path.split(".")))], schema)


def provider_directory(entries: DataFrame, notes: DataFrame, namespace_hash: str,
                       broadcast_rows: int | bool = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Providers: direct children of the namespace with a wallet note and a provider-id note.

    ``wallet_address`` is the highest wallet value, then ASCII lower-cased; ``provider_id``
    the highest provider-id value. Empty and space-padded values pass unchanged. Two
    providers may share a wallet.
    """
    children = (entries.where(F.col("parent_hash") == namespace_hash)
                .select(F.col("namehash").alias("entry_hash"), "full_name"))
    vals = _note_values(notes.join(bounded_broadcast(children.select("entry_hash"), broadcast_rows),
                                   "entry_hash", "left_semi"))
    return (children.join(vals, "entry_hash")
            .where(F.col("wallet_note").isNotNull() & F.col("provider_id_note").isNotNull())
            .select(F.col("entry_hash").alias("provider_entry_namehash"),
                    F.col("full_name").alias("provider_entry_name"),
                    ascii_lower("wallet_note").alias("wallet_address"),
                    F.col("provider_id_note").alias("provider_id")))


def sender_allowlist(entries: DataFrame, prefix: str = DEFAULT_SENDER_PREFIX) -> DataFrame:
    """Allowed senders: lower-cased TBA of entries named with ``prefix`` (case-sensitive), at any depth.

    One row per address; case variants are one address, and the highest full name wins.
    """
    return (entries.where(F.col("tba").isNotNull() & F.col("full_name").startswith(prefix))
            .groupBy(ascii_lower("tba").alias("tba"))
            .agg(F.max("full_name").alias("full_name")))


def account_lookup(entries: DataFrame) -> DataFrame:
    """Owner of every entry-owned address: the entry with the highest full name per lower-cased TBA."""
    owner = F.max(F.struct("full_name", "namehash"))
    return (entries.where(F.col("tba").isNotNull())
            .groupBy(ascii_lower("tba").alias("tba"))
            .agg(owner.alias("o"))
            .select("tba", F.col("o.full_name").alias("full_name"), F.col("o.namehash").alias("namehash")))


def tba_conflicts(entries: DataFrame, prefix: str = DEFAULT_SENDER_PREFIX) -> DataFrame:
    """Addresses claimed as TBA by two or more entries, with the names each lookup picks.

    Entries are first reduced to distinct (address, name) pairs with their entry counts,
    so a heavily shared address reaches its final group pre-aggregated.
    """
    pairs = (entries.where(F.col("tba").isNotNull())
             .groupBy(ascii_lower("tba").alias("tba"), "full_name")
             .agg(F.count(F.lit(1)).alias("n")))
    allowed = F.when(F.col("full_name").startswith(prefix), F.col("full_name"))
    return (pairs.groupBy("tba")
            .agg(F.sum("n").cast(LongType()).alias("entry_count"),
                 F.sort_array(F.collect_list("full_name")).alias("names"),
                 F.max("full_name").alias("chosen_name"),
                 F.max(allowed).alias("allowed_name"))
            .where(F.col("entry_count") >= 2))


def shared_wallets(providers: DataFrame) -> DataFrame:
    """Wallets held by two or more providers, with the providers' names in ascending order."""
    return (providers.groupBy("wallet_address")
            .agg(F.count(F.lit(1)).alias("provider_count"),
                 F.sort_array(F.collect_list("provider_entry_name")).alias("provider_names"))
            .where(F.col("provider_count") >= 2))


def registry_paths(entries: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each entry's path to the root, following parent links one hop per pass.

    A chain stops at the root hash, at a parent that matches no entry, or at an entry
    already on the chain (a loop). ``resolved_name`` joins the labels met, the entry's
    own first; ``depth`` counts the entries on the chain; ``reaches_root`` is true only
    when the chain ends at the root; ``name_matches`` when it does and the resolved name
    equals the stored full name.

    The parent side is hash-partitioned by namehash once and kept, so a pass shuffles
    only the chains still walking; the number of passes is the registry's greatest
    depth. With a checkpoint directory each pass is checkpointed, so the plan does not
    grow with the depth and a lost executor only repeats the current pass.
    """
    spark = entries.sparkSession
    use_ckpt = checkpoint and spark.sparkContext.getCheckpointDir() is not None
    keep = (lambda df: df.checkpoint(eager=True)) if use_ckpt else (lambda df: df)
    nodes = entries.select("namehash", "parent_hash", "label", "full_name")
    # about 100,000 entries per partition, at most the session's shuffle partitions
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-nodes.count() // 100_000)))
    parents = keep(nodes.select(F.col("namehash").alias("p_hash"), F.col("parent_hash").alias("p_parent"),
                                F.col("label").alias("p_label")).repartition(parts, "p_hash"))
    walk = nodes.select(
        "namehash", "full_name",
        F.col("parent_hash").alias("next_hash"),
        F.col("label").alias("resolved_name"),
        F.lit(1).cast(LongType()).alias("depth"),
        F.array("namehash").alias("visited"),
    )
    finished = []
    while True:
        step = walk.join(parents, walk.next_hash == parents.p_hash, "left")
        stop = ((F.col("next_hash") == ROOT_HASH) | F.col("p_hash").isNull()
                | F.array_contains("visited", F.col("next_hash")))
        step = keep(step.withColumn("_stop", stop))
        finished.append(step.where("_stop").select(
            "namehash", "full_name", "depth", "resolved_name",
            (F.col("next_hash") == ROOT_HASH).alias("reaches_root")))
        going = step.where(~F.col("_stop")).select(
            "namehash", "full_name",
            F.col("p_parent").alias("next_hash"),
            F.concat_ws(".", "resolved_name", "p_label").alias("resolved_name"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("visited", F.col("next_hash")).alias("visited"),
        )
        if going.isEmpty():
            break
        walk = going
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(
        "namehash", "depth", "resolved_name", "reaches_root",
        (F.col("reaches_root") & (F.col("resolved_name") == F.col("full_name"))).alias("name_matches"),
    )
