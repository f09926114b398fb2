"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the input tables. All but the last return documents with the columns they came with.

A stage's result has to be written before the next stage starts: that stage first deletes
the intermediate tables which the one before it made, so that they don't pile up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import decontamination, secrets, toxicity
from paytally.llm.byte_pairs import ByteLevelTokenizer, read_ranks
from paytally.llm.jaccard_join import near_duplicates
from paytally.llm.queries import contaminated, tokenizer_file
from paytally.llm.storage import drop_tables, free_name, keep, read_input, recorded_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_behind: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Delete what the stage before left behind, and remember what this one makes."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(spark, _left_behind)
        with recorded_tables() as made:
            result = stage(spark, docs, sf_dir)
        _left_behind.extend(made)
        return result

    return run_stage


@tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the nearest labelled examples don't judge toxic."""
    index = toxicity.fit(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels"))
    found = free_name(docs, "toxicity")
    return toxicity.score(docs, index).where(F.col(found)["predicted"] == 0).select(*docs.columns)


@tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, a null id only if there is no other.

    Every row is compared by itself, whether its id is null or repeated. Texts without words
    are no duplicates of each other, unless they repeat an id.
    """
    row = free_name(docs, "_row")
    docs = keep(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    ids = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("id"))
    member = lambda kind, value: F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"))
    group = F.when(F.col("n_shingles") > 0, member("text", "component_id")).when(F.col("id").isNotNull(), member("id", "id")).otherwise(member("row", "row"))
    rows = keep(near_duplicates(docs, row).withColumnRenamed("doc_id", "row").join(ids, "row")
                .select("row", group.alias("group"), F.struct(F.col("id").isNull().alias("unnamed"), "id", "row").alias("rank")), "groups")
    firsts = rows.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = rows.join(firsts, "group").where("row <> first.row").select(F.col("row").alias(row))
    return docs.join(copies, row, "left_anti").drop(row)


@tidy
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which benchmark passages make up less than a twentieth."""
    found = decontamination.find_benchmark(docs, read_input(spark, sf_dir, "benchmark"))
    return found.where(~contaminated(free_name(docs, "contamination"))).select(*docs.columns)


@tidy
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark and its length brought up to date."""
    found = free_name(docs, "secrets")
    masked = secrets.masked(secrets.find_secrets(docs), found)
    return masked.withColumn("n_chars", F.when(F.size(found) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


@tidy
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document's byte-level BPE tokens."""
    tokenizer = ByteLevelTokenizer(spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    return docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids")) \
        .withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
