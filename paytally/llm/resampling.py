"""Draw the documents of a corpus that look most like a target set.

Features are all runs of one to three consecutive words, hashed to buckets by the CRC-32 of
their text. A bucket's gain is the logarithm of how much commoner it is in the target than
in the corpus, and a document's weight is the sum of its features' gains. Adding Gumbel
noise to the weights and taking the highest sums draws without replacement, in proportion
to the documents' importance.

No feature's text is ever built. Each text is reduced to lower-case words with one space
between them and scanned once, keeping the CRC of everything before each word's end. A
run's CRC follows from two of those: the CRC before the run, moved past the run's length by
a linear map over GF(2), cancels out of the CRC at its end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.storage import free_name, in_global_order, keep, running_before
from paytally.llm.words import ALPHANUMERIC, chunks, word_runs

BUCKETS = 10_000
LONGEST = 3
#: The CRC-32 polynomial, lowest power first.
POLYNOMIAL = 0xEDB88320


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit vectors, given by its results for every value of each byte."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


@cache
def _past(power: int) -> np.ndarray:
    """The map that moves a CRC past ``2 ** power`` zero bytes."""
    vectors = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    if power:
        return _apply(_past(power - 1), _apply(_past(power - 1), vectors))
    for _ in range(8):
        vectors = np.where(vectors & 1, vectors >> 1 ^ np.uint32(POLYNOMIAL), vectors >> 1)
    return vectors


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC's share in the CRC of a text that goes on for ``lengths`` more bytes."""
    crcs = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> power & 1)
        crcs[chosen] = _apply(_past(power), crcs[chosen])
    return crcs


def run_crcs(texts: pa.Array) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for each run length the runs' texts (by position) and CRCs."""
    found = word_runs(texts, ALPHANUMERIC)
    lengths, n_words = found.ends - found.starts, np.diff(found.offsets)
    ends = np.cumsum(lengths + 1)
    spaced = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    spaced[np.arange(len(spaced) - len(lengths)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)] = found.data[found.data != 0]
    scanned, crc, at, crcs = spaced.tobytes(), 0, 0, []
    for end in ends.tolist():
        crc = zlib.crc32(scanned[at:end], crc)
        crcs.append(crc)
        at = end
    after = np.array([0, *crcs], np.uint32)
    # a space more: zlib inverts the CRC before and after it goes on
    before = ~_apply(_past(0), ~after[:-1] ^ np.uint32(32))
    owner = np.repeat(np.arange(len(n_words)), n_words)

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in range(1, LONGEST + 1):
            first = np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:]) if len(owner) >= width else np.zeros(0, np.int64)
            last = first + width - 1
            yield owner[first], after[last + 1] ^ moved(before[first], ends[last] - ends[first] + lengths[first])

    return n_words, runs()


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, run in chunks(batch.column(0)):
                for _, crcs in run_crcs(run)[1]:
                    total += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def fit(corpus: DataFrame, target: DataFrame, text: str = "text") -> np.ndarray:
    """Each bucket's gain in thousandths: how much commoner it is in ``target`` than in ``corpus``.

    Each bucket counts once more than it occurs, so empty tables and unseen buckets have
    gains as well.
    """
    own, wanted = bucket_counts(corpus, text).tolist(), bucket_counts(target, text).tolist()
    all_own, all_wanted = sum(own) + BUCKETS, sum(wanted) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted)])


def weigh(documents: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``importance``: a struct of n_words, n_features and weight (the sum of gains).

    Null and empty texts have no features and weight 0. A column already called
    ``importance`` stays; the new one gets ``_`` appended.
    """
    @F.arrow_udf("n_words long, n_features long, weight long")
    def importance(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for first, part in chunks(texts):
            own = slice(first, first + len(part))
            n_words[own], runs = run_crcs(part)
            for owner, crcs in runs:
                n_features[own] += np.bincount(owner, minlength=len(part))
                # sums of integers below 2^53 are exact in doubles
                weight[own] += np.bincount(owner, gains[crcs % BUCKETS], len(part)).astype(np.int64)
        return pa.StructArray.from_arrays(list(map(pa.array, (n_words, n_features, weight))), ["n_words", "n_features", "weight"])

    return documents.withColumn(free_name(documents, "importance"), importance(F.col(text)))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on ``seed`` and ``key`` alone (a null key counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def draw(weighed: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id",
         importance: str = "importance") -> DataFrame:
    """Add ``score`` and ``rank`` to rows of ``weigh``; drawn rows are ranked from 1, the others' rank is null.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are drawn
    (rounded down): those with the highest scores, ties to the smaller key. Rows that repeat a
    key share its noise; if their scores are equal too, which of them comes first is open.
    Drop long columns first, since the rows are sorted. Taken names get ``_`` appended.
    """
    score, rank, fall = (free_name(weighed, name) for name in ("score", "rank", "_fall"))
    able = F.col(importance)["n_words"] >= least_words
    scored = weighed.withColumn(score, F.col(importance)["weight"] + gumbel_noise(F.col(key), seed))
    scored = keep(scored.withColumn(fall, F.when(able, -F.col(score))), "importance")
    n_drawn = scored.where(F.col(fall).isNotNull()).count() * percent // 100
    laid, part, place = in_global_order(scored, [F.col(fall).asc_nulls_last(), F.col(key)], "draw")
    before = running_before(laid.groupBy(part).agg(F.count("*").alias("n")), part, "n")
    at = F.col("_before") + F.col(place) + 1
    return (laid.join(F.broadcast(before), part)
            .withColumn(rank, F.when(F.col(fall).isNotNull() & (at <= n_drawn), at))
            .select(*weighed.columns, score, rank))
