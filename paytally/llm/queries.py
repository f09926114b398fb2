"""Each operator applied to whole tables, with digests of its results that are easy to compare.

Every function takes the session and the folder of the tables. All but the search return one row per
input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import decontamination, lexical_search, quality, resampling, secrets, sharding, token_files, toxicity, urls
from paytally.llm.byte_pairs import ByteLevelTokenizer, read_ranks
from paytally.llm.jaccard_join import near_duplicates
from paytally.llm.storage import read_input


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined_digest(values: Column) -> Column:
    """SHA-256, in lower-case hex, of an array's elements as comma-joined text."""
    return F.sha2(F.array_join(values, ","), 256)


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids whose labels are kept for evaluation."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    documents, labels = read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels")
    index = toxicity.fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(documents.select("doc_id", "text"), index).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.score", "toxicity.predicted", "toxicity.evidence")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the smallest document it is linked with."""
    return near_duplicates(read_input(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, their digest, and all spans as text."""
    found = secrets.find_secrets(read_input(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    spelled = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), joined_digest(spelled(base)).alias("base_sha256"),
                        F.array_join(spelled(F.col("secrets")), ",").alias("spans"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document inside benchmark windows, and the items found; contaminated from a twentieth on."""
    found = decontamination.find_benchmark(read_input(spark, tables_dir, "documents").select("doc_id", "text"),
                                           read_input(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.col("contamination.items").cast("array<string>"))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
                        joined_digest(items).alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated(found: str = "contamination") -> Column:
    """Whether benchmark windows cover at least a twentieth of a text's words; ``found`` is the column that says where."""
    hit = F.col(found)["n_hit"]
    return (hit > 0) & (20 * hit >= F.col(found)["n_words"])


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests of both."""
    tokenizer = ByteLevelTokenizer(spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    encoded = read_input(spark, tables_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url, with the rule that decided it, if one did."""
    pages = read_input(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, urls.fit(pages)).select("page_id", "host", "path", "rule", "verdict")


SHARDS = 16


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of sixteen with nearly equal bytes, and its place in it."""
    text = F.coalesce("text", F.lit(""))
    rows = read_input(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rank = lambda c: F.crc32(F.coalesce(F.col(c), F.lit("")))
    placed = sharding.kd_shards(rows, "size", [rank("source"), rank("lang"), F.log("size")], F.xxhash64("doc_id"), SHARDS)
    return sharding.with_slots(placed.select("doc_id", "size", "text_crc32", "shard"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


#: The id that ends each document in written token files.
END_ID = 2


def written_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids as read back from written token files: place, number and checksum."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition:
        frames = token_files.write_tokens(read_input(spark, tables_dir, "documents"), definition.read(), END_ID)
    return token_files.read_tokens(frames).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                  F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the base rules, and whether its lines are mostly content."""
    documents = read_input(spark, tables_dir, "documents")
    field = quality.fit(documents, read_input(spark, tables_dir, "labels"))
    return quality.judge(documents.select("doc_id", "text"), field).select("doc_id", "quality.*")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the twentieth drawn by it."""
    documents = read_input(spark, tables_dir, "documents")
    weighed = resampling.weigh(documents, resampling.fit(documents, read_input(spark, tables_dir, "benchmark")))
    return resampling.draw(weighed.select("doc_id", "importance")).select("doc_id", "importance.n_features", "importance.weight", "score", "rank")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))
