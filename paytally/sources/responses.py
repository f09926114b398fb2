"""Landed block-explorer answers: classification, landing and the ranges still owed.

Each response answers one request for a wallet's transfers over an inclusive block
range. Outcomes are tested in order: ``http_error`` (status not 200), ``error`` (no
JSON object), ``ok`` (member ``status`` is the string ``"1"``), ``empty`` (message
exactly "No transactions found"), ``rate_limited`` (message contains "rate limit"),
and ``error`` for anything else. An ``ok`` whose ``result`` is neither an array nor
null is an ``error``. Bodies are parsed once into Spark's VARIANT type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from paytally.functions import ascii_lower, parse_digits
from paytally.sources import schemas
from paytally.settings import DEFAULT_CHAIN_ID, DEFAULT_CONTRACT

TRANSFER_FIELDS = ["hash", "blockNumber", "timeStamp", "from", "to", "value", "gasUsed"]


def accept_repeated_names(spark: SparkSession) -> None:
    """Let this session parse JSON objects that repeat a member name; the last one of a name counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(body: str) -> F.Column:
    """The column ``body`` as VARIANT if its whole text is one JSON object, else null.

    White space around the object is allowed. The parser stops after the first value, so
    the text is parsed as the only element of an array: anything after the object shows,
    unless it closes the array itself. Texts in which that could happen are parsed once
    more, as an object's member, which such a rest can't close.
    """
    return F.expr(f"""CASE WHEN {body} RLIKE '^[ \\\\t\\\\r\\\\n]*[{{]' AND {body} RLIKE '[}}][ \\\\t\\\\r\\\\n]*\\\\z'
        AND size(try_variant_get(try_parse_json(concat('[', {body}, ']')), '$', 'array<variant>')) = 1
        AND ({body} NOT RLIKE '[}}][ \\\\t\\\\r\\\\n]*\\\\]' OR try_parse_json(concat('{{"whole":', {body}, '}}')) IS NOT NULL)
        THEN try_variant_get(try_parse_json(concat('[', {body}, ']')), '$[0]', 'variant') END""")


def _parsed(responses: DataFrame) -> DataFrame:
    """Responses with the body parsed once (``_v``) and the outcome; already parsed frames pass through."""
    if {"_v", "_is_object", "outcome"}.issubset(responses.columns):
        return responses
    accept_repeated_names(responses.sparkSession)
    parsed = responses.withColumn("_v", json_object("body"))
    parsed = parsed.withColumn("_is_object", F.col("_v").isNotNull())
    return parsed.withColumn("outcome", _outcome())


def classified(responses: DataFrame) -> DataFrame:
    """Responses with their parsed body and outcome, for several outputs to share one parse."""
    return _parsed(responses)


def _outcome() -> F.Column:
    status_is_one = ((F.expr("schema_of_variant(_v:status)") == "STRING")
                     & (F.expr("try_variant_get(_v, '$.status', 'string')") == "1"))
    message = F.when(F.expr("schema_of_variant(_v:message)") == "STRING",
                     F.expr("try_variant_get(_v, '$.message', 'string')"))
    result_missing = F.expr("_v:result").isNull() | F.expr("is_variant_null(_v:result)")
    result_array = F.expr("try_variant_get(_v, '$.result', 'array<variant>')")
    return (F.when(F.col("http_status") != 200, "http_error")
            .when(F.col("_v").isNull() | ~F.col("_is_object"), "error")
            .when(F.coalesce(status_is_one, F.lit(False)),
                  F.when(result_missing | result_array.isNotNull(), "ok").otherwise("error"))
            .when(F.coalesce(message == "No transactions found", F.lit(False)), "empty")
            .when(F.coalesce(message.contains("rate limit"), F.lit(False)), "rate_limited")
            .otherwise("error"))


def response_classify(responses: DataFrame) -> DataFrame:
    """Outcome of each response and, for ``ok``, the number of transfers it carries."""
    p = _parsed(responses)
    n = F.coalesce(F.size(F.expr("try_variant_get(_v, '$.result', 'array<variant>')")), F.lit(0))
    return p.select("response_id", ascii_lower("wallet").alias("wallet"), "from_block", "to_block", "outcome",
                    F.when(F.col("outcome") == "ok", F.greatest(n, F.lit(0))).otherwise(0)
                    .cast(LongType()).alias("n_transfers"))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Classified responses with the request columns kept, for owed-range bookkeeping."""
    return _parsed(responses).select(
        "response_id", ascii_lower("wallet").alias("wallet"), ascii_lower("contract").alias("contract"),
        "chain_id", "from_block", "to_block", "fetched_at", "outcome")


def answered_transfers(responses: DataFrame, *kept: str) -> DataFrame:
    """Elements of the successful answers as text columns, with the answer's ``kept`` columns."""
    ok = _parsed(responses).where(F.col("outcome") == "ok")
    elems = ok.select("response_id", *kept, F.posexplode(F.expr("try_variant_get(_v, '$.result', 'array<variant>')"))
                      .alias("position", "e"))
    fields = {f: F.expr(f"try_variant_get(e, '$.{f}', 'string')") for f in TRANSFER_FIELDS}
    return elems.select("response_id", F.col("position").cast(LongType()).alias("position"),
                        *[c.alias(f) for f, c in fields.items()],
                        F.expr("try_variant_get(e, '$.contractAddress', 'string')").alias("_contract"), *kept)


def response_landing(responses: DataFrame) -> DataFrame:
    """One raw transfer row per element of each ``ok`` response, text exactly as given.

    Nothing is deduplicated or filtered: a transfer returned twice lands twice, under
    different response ids. ``position`` is the 0-based index in the result array.
    """
    return answered_transfers(responses, "chain_id").select(
        "response_id", "position", *TRANSFER_FIELDS, F.col("_contract").alias("contract"), "chain_id")


def answered_payments(responses: DataFrame, cursor: int, to_block: int, contract: str = DEFAULT_CONTRACT,
                      chain_id: int = DEFAULT_CHAIN_ID, bucket_blocks: int = 100_000) -> DataFrame:
    """Typed transfers from the answers that are paid to the wallet asked about and still to be credited.

    Those are the ones above the cursor, and older ones in a block range that some answer
    failed to deliver for the same wallet: the run that passed it could not see them.
    Blocks go up to ``to_block``. ``seq`` is the answer's id with the position in it.
    """
    asked = _parsed(responses).where((ascii_lower("contract") == contract.lower()) & (F.col("chain_id") == chain_id))
    rows = answered_transfers(asked, "wallet").withColumns({
        "wallet": ascii_lower("wallet"), "block_number": parse_digits("blockNumber"), "from_address": ascii_lower("from"),
        "to_address": ascii_lower("to"), "seq": F.struct("response_id", "position")})
    rows = rows.where((F.col("to_address") == F.col("wallet")) & F.col("block_number").between(1, to_block)).drop("_contract")
    failed = asked.where(~F.col("outcome").isin("ok", "empty")).select(
        ascii_lower("wallet").alias("wallet"), F.col("from_block").alias("lo"), F.col("to_block").alias("hi"))
    blocks = rows.where(F.col("block_number") <= cursor).select(
        "wallet", F.col("block_number").alias("from_block"), F.col("block_number").alias("to_block")).distinct()
    missed = _covered(blocks, failed, bucket_blocks).where("covered").select("wallet", F.col("from_block").alias("block_number"))
    late = rows.where(F.col("block_number") <= cursor).join(missed, ["wallet", "block_number"], "left_semi")
    return rows.where(F.col("block_number") > cursor).unionByName(late)


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP 200 whose body is not a JSON object, for quarantine."""
    p = _parsed(responses)
    return (p.where((F.col("http_status") == 200) & (F.col("_v").isNull() | ~F.col("_is_object")))
            .select("response_id", "wallet", "from_block", "to_block", "body", "fetched_at"))


def _covered(ranges: DataFrame, good: DataFrame, bucket_blocks: int) -> DataFrame:
    """``ranges`` with ``covered``: some good range of the wallet has lo <= from_block and hi >= to_block.

    That holds when the greatest ``hi`` among the wallet's good ranges starting at or
    before ``from_block`` reaches ``to_block``. The running maximum is computed per
    (wallet, block bucket) plus a carry from earlier buckets, so no window spans a whole
    wallet and no pair of ranges is ever formed.
    """
    bucket = F.floor(F.col("lo") / F.lit(bucket_blocks)).cast(LongType())
    g = good.select("wallet", "lo", "hi").withColumn("bucket", bucket)
    r = ranges.withColumn("lo", F.col("from_block")).withColumn("bucket", bucket)
    per_bucket = (g.select("wallet", "bucket", "hi")
                  .unionByName(r.select("wallet", "bucket", F.lit(None).cast(LongType()).alias("hi")))
                  .groupBy("wallet", "bucket").agg(F.max("hi").alias("bucket_hi")))
    w_buckets = Window.partitionBy("wallet").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("wallet", "bucket", F.max("bucket_hi").over(w_buckets).alias("carry_hi"))
    events = (g.select("wallet", "bucket", "lo", "hi", F.lit(0).alias("kind"),
                       F.lit(None).cast(LongType()).alias("from_block"),
                       F.lit(None).cast(LongType()).alias("to_block"))
              .unionByName(r.select("wallet", "bucket", "lo", F.lit(None).cast(LongType()).alias("hi"),
                                    F.lit(1).alias("kind"), "from_block", "to_block")))
    w_in = (Window.partitionBy("wallet", "bucket").orderBy("lo", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (events.withColumn("run_hi", F.max("hi").over(w_in)).where(F.col("kind") == 1)
            .join(carry, ["wallet", "bucket"], "left"))
    best = F.greatest(F.col("run_hi"), F.col("carry_hi"))
    return seen.select("wallet", "from_block", "to_block",
                       F.coalesce(best >= F.col("to_block"), F.lit(False)).alias("covered"))


def failed_ranges(responses: DataFrame, contract: str = DEFAULT_CONTRACT,
                  chain_id: int = DEFAULT_CHAIN_ID, bucket_blocks: int = 100_000) -> DataFrame:
    """Wallet block ranges still owed: no ``ok`` or ``empty`` answer of the wallet covers them.

    A range is a distinct (lower-cased wallet, from_block, to_block); ``attempts`` counts
    its responses and ``reason`` is the outcome of its latest one (greatest fetched_at,
    then response id).
    """
    o = response_outcomes(responses).where((F.col("contract") == contract.lower())
                                           & (F.col("chain_id") == chain_id))
    ranges = (o.groupBy("wallet", "from_block", "to_block")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.max(F.struct("fetched_at", "response_id", "outcome")).alias("latest")))
    good = (o.where(F.col("outcome").isin("ok", "empty"))
            .groupBy("wallet", F.col("from_block").alias("lo")).agg(F.max("to_block").alias("hi")))
    owed = _covered(ranges.select("wallet", "from_block", "to_block"), good, bucket_blocks).where(~F.col("covered"))
    return (ranges.join(owed.select("wallet", "from_block", "to_block"), ["wallet", "from_block", "to_block"])
            .select("wallet", "from_block", "to_block", F.col("latest.outcome").alias("reason"), "attempts"))


def fetch_plan(wallets: DataFrame, window_from: int, window_to: int, window_empty: bool,
               owed: DataFrame) -> DataFrame:
    """Ranges a run fetches: each provider wallet over the window, plus its owed ranges."""
    w = wallets.select(F.col("wallet_address").alias("wallet")).distinct()
    planned = owed.join(w, "wallet", "left_semi").select("wallet", "from_block", "to_block",
                                                         F.lit("owed").alias("reason"))
    if window_empty:
        return planned
    window_rows = w.select("wallet", F.lit(window_from).cast(LongType()).alias("from_block"),
                           F.lit(window_to).cast(LongType()).alias("to_block"), F.lit("window").alias("reason"))
    return window_rows.unionByName(planned)


def land_responses(responses: DataFrame, out_dir: str, contract: str = DEFAULT_CONTRACT,
                   chain_id: int = DEFAULT_CHAIN_ID) -> DataFrame:
    """Land explorer answers under ``out_dir`` and return the landed transfer rows read back.

    Writes ``outcomes`` (one row per response), ``owed`` (the ranges still owed),
    ``quarantine`` (HTTP 200 bodies that are not JSON objects, with their response id)
    and ``transfers`` (one raw row per element of each ``ok`` answer).
    """
    spark = responses.sparkSession
    # parse every body once; the four outputs read the kept, classified answers
    responses = classified(responses)
    if spark.sparkContext.getCheckpointDir():
        responses = responses.checkpoint(eager=True)
    response_classify(responses).write.mode("overwrite").parquet(os.path.join(out_dir, "outcomes"))
    failed_ranges(responses, contract, chain_id).write.mode("overwrite").parquet(os.path.join(out_dir, "owed"))
    unreadable_responses(responses).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    landed = os.path.join(out_dir, "transfers")
    response_landing(responses).write.mode("overwrite").parquet(landed)
    return spark.read.schema(schemas.RESPONSE_TRANSFERS).parquet(landed)
