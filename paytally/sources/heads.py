"""Chain-head polls: decoding the latest block height per chain.

A poll is valid when its HTTP status is 200, its body is a JSON object without a
non-null ``error`` member, and its ``result`` is a string of ``0x`` and hex digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions import hex_height
from paytally.sources.responses import accept_repeated_names, json_object


class NoValidHead(RuntimeError):
    """No valid chain-head poll exists for the tracked chain; a run must not write."""


def decoded_polls(head_responses: DataFrame) -> DataFrame:
    """Each poll with its decoded ``height`` (null when rejected) and the rejection ``reason``.

    A body is a JSON object when its whole text is one, white space around it aside.
    """
    accept_repeated_names(head_responses.sparkSession)
    parsed = head_responses.withColumn("_v", json_object("body"))
    v = F.col("_v")
    is_object = v.isNotNull()
    err = F.expr("_v:error")
    has_error = err.isNotNull() & ~F.expr("is_variant_null(_v:error)")
    result_is_string = F.expr("schema_of_variant(_v:result)") == "STRING"
    height = hex_height(F.expr("try_variant_get(_v, '$.result', 'string')"))
    reason = (F.when(F.col("http_status") != 200, "http_status")
              .when(~is_object, "not_json_object")
              .when(has_error, "error_member")
              .when(~F.coalesce(result_is_string, F.lit(False)) | height.isNull(), "bad_result"))
    return parsed.select("poll_id", "chain_id", "http_status", "body", "fetched_at",
                        F.when(reason.isNull(), height).alias("height"), reason.alias("reason"))


def chain_head(head_responses: DataFrame) -> DataFrame:
    """Per chain: the highest valid height (null without a valid poll), valid and rejected poll counts."""
    d = decoded_polls(head_responses)
    return d.groupBy("chain_id").agg(
        F.max("height").alias("head_block"),
        F.count_if(F.col("reason").isNull()).alias("valid_polls"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_polls"),
    )


def rejected_polls(head_responses: DataFrame) -> DataFrame:
    """Polls that were rejected, with the reason."""
    return decoded_polls(head_responses).where(F.col("reason").isNotNull()).drop("height")


def head_block(head_responses: DataFrame, chain_id: int) -> int:
    """Latest valid height of one chain; raises ``NoValidHead`` when there is none."""
    return head_of_decoded(decoded_polls(head_responses.where(F.col("chain_id") == chain_id)), chain_id)


def head_of_decoded(polls: DataFrame, chain_id: int) -> int:
    """Latest valid height among already decoded polls of one chain; raises ``NoValidHead``."""
    row = polls.agg(F.max("height").alias("h")).first()
    if row is None or row.h is None:
        raise NoValidHead(f"no valid chain head for chain {chain_id}")
    return int(row.h)
