"""Toxicity by the votes of the nearest labelled examples, under exact TF-IDF cosine similarity.

A bounded sample of the labelled texts is indexed over its whole vocabulary, and every text is
searched for. The index is an inverted one in blocks: examples are laid out so that similar ones
are neighbours, and each term records its highest weight in every block of examples. These
peaks bound how similar a block's examples can be, so most blocks are never opened, and yet the
nearest examples are exact. Terms that tell toxic from other examples weigh more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm import words
from paytally.llm.storage import free_name, keep

#: Labelled texts that are indexed at most; beyond that, an even sample by the hash of their ids.
EXAMPLES = 4096
NEIGHBOURS = 50
#: Chi-squared statistic of a term against the label from which on it weighs more, about one chance in 10^8.
ASSOCIATION = 33.0
#: How many times its TF-IDF weight such a term has; chosen by leaving out one labelled example at a time, without held-out labels.
BOOST = 10.0
TOXIC_AT = 0.3
#: Examples in a block of the index, and blocks that are opened before any is ruled out.
BLOCK, OPENED = 128, 2
#: Terms in at least this share of the examples, as far as there are so many, are stored as matrix rows.
COMMON, MATRIX_ROWS = 0.02, 512
_TOGETHER = 64
_DIRECTIONS = 32
#: What rounding may take from a bound.
_SLACK = 1e-5


@dataclass
class ExampleIndex:
    """Labelled examples by term and block."""

    terms: np.ndarray  # sorted term hashes
    weights: np.ndarray
    entries: np.ndarray  # where each term's blocks start in the next three
    block: np.ndarray
    peak: np.ndarray  # highest weight of the term in the block
    starts: np.ndarray  # where the block's examples with the term start in the next two
    places: np.ndarray
    held: np.ndarray  # normalized weights
    row: np.ndarray  # of each common term in the next two, else -1
    common: np.ndarray  # normalized weights of common terms in every example
    common_peaks: np.ndarray  # and their highest in every block
    ids: np.ndarray
    toxic: np.ndarray
    base_rate: float  # toxic share of texts without known words

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Known terms of each text, and their normalized weights."""
        for _, run in words.chunks(texts):
            found = words.word_runs(run, words.ALPHANUMERIC)
            for a, b in zip(found.offsets[:-1], found.offsets[1:]):
                yield self.vector(*np.unique(found.hashes[a:b], return_counts=True))

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known ones of some distinct terms, and their normalized weights."""
        at = np.minimum(np.searchsorted(self.terms, found), max(len(self.terms) - 1, 0))
        known = self.terms[at] == found if len(self.terms) else np.zeros(len(found), bool)
        terms = at[known]
        weights = (1 + np.log(counts[known])) * self.weights[terms]
        return terms, weights / max(math.sqrt(weights @ weights), 1e-30)

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], leave: np.ndarray | None = None) -> Iterator[tuple[float | None, np.ndarray, np.ndarray]]:
        """Of each text the toxic share of its neighbours by similarity, their places and similarities, nearest first.

        The share is drawn towards the base rate by one vote, and null without known words.
        ``leave`` names an example for each text that is no neighbour of it.
        """
        for first in range(0, len(vectors), _TOGETHER):
            some = vectors[first:first + _TOGETHER]
            left = None if leave is None else leave[first:first + _TOGETHER]
            for (terms, _), scores, least in zip(some, *self._scores(some, left)):
                places = np.flatnonzero((scores >= least - _SLACK) & (scores > 0))
                near = scores[places].astype(float).round(6)
                order = np.lexsort((self.ids[places], -near))[:NEIGHBOURS]
                places, near = places[order], near[order]
                yield float((near @ self.toxic[places] + self.base_rate) / (near.sum() + 1)) if len(terms) else None, places, near

    def _scores(self, vectors: list[tuple[np.ndarray, np.ndarray]], leave: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Similarities of texts with the examples in all blocks that can hold near ones, and what the last of the near ones reaches."""
        n, n_blocks = len(self.ids), self.common_peaks.shape[1]
        common = np.zeros((len(vectors), len(self.common)), np.float32)
        rare = []
        for own, (terms, weights) in zip(common, vectors):
            row = self.row[terms]
            own[row[row >= 0]] = weights[row >= 0]
            entries, sizes = _ranges(self.entries, terms[row < 0])
            rare.append((entries, self.block[entries], np.repeat(weights[row < 0], sizes)))
        bounds = common @ self.common_peaks
        for own, (entries, blocks, weights) in zip(bounds, rare):
            own += np.bincount(blocks, weights * self.peak[entries], minlength=n_blocks)
        scores = np.zeros((len(vectors), n), np.float32)

        def open_blocks(chosen: np.ndarray) -> np.ndarray:
            for block in np.flatnonzero(chosen.any(0)):
                texts, examples = np.flatnonzero(chosen[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                scores[texts, examples] = common[texts] @ self.common[:, examples]
            for text, (entries, blocks, weights) in enumerate(rare):
                own = chosen[text][blocks]
                at, sizes = _ranges(self.starts, entries[own])
                scores[text] += np.bincount(self.places[at], np.repeat(weights[own], sizes) * self.held[at], minlength=n)
            if leave is not None:
                scores[np.arange(len(vectors)), leave] = 0
            return np.partition(scores, -NEIGHBOURS, 1)[:, -NEIGHBOURS] if n > NEIGHBOURS else np.zeros(len(vectors))

        best = np.partition(bounds, -OPENED, 1)[:, -OPENED:-OPENED + 1 or None] if n_blocks > OPENED else np.zeros((len(vectors), 1))
        first = bounds >= best
        least = open_blocks(first)
        return scores, open_blocks(~first & (bounds >= least[:, None] - _SLACK))


def _ranges(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from ``starts[r]`` up to ``starts[r + 1]`` for each of the rows, and how many each has."""
    first = starts[rows]
    sizes = starts[rows + 1] - first
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes), sizes


@dataclass
class ToxicityModel:
    """The examples, sent to the tasks once, and the calibration of their votes."""

    examples: Broadcast
    slope: float = 1.0
    offset: float = 0.0

    def chance(self, share: float | None) -> float:
        """Calibrated chance of being toxic."""
        return self.examples.value.base_rate if share is None else 1 / (1 + math.exp(-self.slope * _logit(share) - self.offset))


def _logit(p: float) -> float:
    p = min(max(p, 1e-4), 1 - 1e-4)
    return math.log(p / (1 - p))


def fit(documents: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> ToxicityModel:
    """Index up to ``limit`` rows of ``labels`` (doc_id, toxic) with their texts from ``documents``.

    With more rows than that, those with the lowest hashes of their ids are taken. Rows with a null
    id or label are ignored, repeated ones count once; without usable labels every score is 0.
    """
    context = documents.sparkSession.sparkContext
    order = [F.xxhash64("doc_id"), "doc_id", "toxic"]
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct().orderBy(*order).limit(limit))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    # An id can be repeated any number of times, so the bound is kept after the join as well.
    examples = keep(texts.mapInArrow(_described, _EXAMPLE).orderBy(*order, "passage", "terms").limit(limit)
                    .repartition(context.defaultParallelism).withColumn("row", F.monotonically_increasing_id()), "examples")
    rows = examples.toArrow().sort_by([(c, "ascending") for c in ("doc_id", "toxic", "passage", "row")])
    index, place = _index(rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float), rows["passage"].to_numpy(),
                          _unpacked(rows["terms"]), _unpacked(rows["counts"]))
    model = ToxicityModel(held := context.broadcast(index))
    if len(index.ids):
        numbered = np.argsort(rows["row"].to_numpy())
        numbers, place = rows["row"].to_numpy()[numbered], place[numbered]

        def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = place[np.searchsorted(numbers, batch.column(0).to_numpy())]
                vectors = [held.value.vector(t, c) for t, c in zip(*map(_unpacked, batch.columns[1:]))]
                yield pa.record_batch([pa.array(places), pa.array([v[0] for v in held.value.votes(vectors, places)], pa.float64())], names=["place", "share"])

        votes = examples.select("row", "terms", "counts").mapInArrow(left_out, "place long, share double").where("share is not null").toArrow().sort_by("place")
        model.slope, model.offset = _calibrated(np.array([_logit(v) for v in votes["share"].to_pylist()]), index.toxic[votes["place"].to_numpy()])
    return model


_EXAMPLE = "doc_id long, toxic int, passage long, terms binary, counts binary"


def _unpacked(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by a passage that near copies share (0 without words), its terms and their counts."""
    for batch in batches:
        passage, terms, counts = [], [], []
        for _, run in words.chunks(batch.column(1)):
            found = words.word_runs(run, words.ALPHANUMERIC)
            for a, b in zip(found.offsets[:-1], found.offsets[1:]):
                passage.append(int(words.window_hashes(found.hashes[a:b], min(5, b - a)).min()) >> 1 if b > a else 0)
                own, times = np.unique(found.hashes[a:b], return_counts=True)
                terms.append(own.tobytes())
                counts.append(times.astype(np.uint64).tobytes())
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(passage, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                              names=["doc_id", "toxic", "passage", "terms", "counts"])


def _index(ids: np.ndarray, toxic: np.ndarray, passage: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple[ExampleIndex, np.ndarray]:
    """Weigh the terms, normalize the examples and lay them out in blocks; also returns the place of each.

    Near copies share a passage and count once in the weights.
    """
    n = len(ids)
    owner = np.repeat(np.arange(n), [len(t) for t in terms])
    known, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
    _, copy, copies = np.unique(passage, return_inverse=True, return_counts=True)
    once = 1 / copies[copy]
    rate = float(once @ toxic / once.sum()) if n else 0.0
    holders = np.bincount(term, once[owner], minlength=len(known))
    bad = np.bincount(term, (once * toxic)[owner], minlength=len(known))
    spread = np.maximum(holders * rate * (1 - rate) * (1 - holders / max(once.sum(), 1)), 1e-9)
    strength = np.where(holders >= 5, (bad - holders * rate) ** 2 / spread, 0)
    weights = np.log((1 + once.sum()) / holders) * np.where(strength >= ASSOCIATION, BOOST, 1)
    held = (1 + np.log(np.concatenate([np.ones(0), *counts]))) * weights[term]
    norms = np.sqrt(np.bincount(owner, held ** 2, minlength=n))
    held /= np.maximum(norms, 1e-30)[owner]

    place = np.empty(n, np.int64)
    layout = _layout(owner, term, held, n, len(known))
    place[layout] = np.arange(n)
    owner = place[owner]
    order = np.lexsort((owner, term))
    term, owner, held = term[order], owner[order], held[order].astype(np.float32)
    block = owner // BLOCK
    sizes = np.bincount(term, minlength=len(known))
    common = np.argsort(-sizes, kind="stable")[:MATRIX_ROWS]
    common = common[sizes[common] >= COMMON * n]
    row = np.full(len(known), -1)
    row[common] = np.arange(len(common))
    n_blocks = -(-n // BLOCK)
    matrix = np.zeros((len(common), n_blocks * BLOCK), np.float32)
    matrix[row[term[row[term] >= 0]], owner[row[term] >= 0]] = held[row[term] >= 0]
    peaks = matrix.reshape(len(common), n_blocks, BLOCK).max(2) if n else matrix
    starts = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])))[:len(term)])
    without = norms == 0
    base = float((toxic[without].sum() + toxic.mean()) / (without.sum() + 1)) if n else 0.0
    index = ExampleIndex(
        known, weights, np.searchsorted(term[starts], np.arange(len(known) + 1)), block[starts], np.maximum.reduceat(held, starts) if len(starts) else held,
        np.append(starts, len(term)), owner, held, row, matrix[:, :n], peaks, ids[layout], toxic[layout], base)
    return index, place


def _layout(owner: np.ndarray, term: np.ndarray, held: np.ndarray, n: int, n_terms: int) -> np.ndarray:
    """An order of the examples in which similar ones are close: halves split at the median of their main direction."""
    parts = [np.arange(n)]
    sketch = np.zeros((n, _DIRECTIONS))
    signs = np.random.default_rng(3).standard_normal((n_terms, _DIRECTIONS)).astype(np.float32)
    for column in range(_DIRECTIONS):
        sketch[:, column] = np.bincount(owner, held * signs[term, column], minlength=n)
    while max(map(len, parts)) > BLOCK:
        halves = []
        for part in parts:
            centred = sketch[part] - sketch[part].mean(0)
            line = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part = part[np.argsort(centred @ line, kind="stable")]
            middle = (len(part) // 2 + BLOCK - 1) // BLOCK * BLOCK
            halves += [part[:middle], part[middle:]] if len(part) > BLOCK else [part]
        parts = halves
    return np.concatenate(parts)


def _calibrated(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic calibration of left-out votes, lightly held to the identity."""
    x = np.stack((votes, np.ones(len(votes))), 1)
    w, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - toxic) + w - prior)
    return max(float(w[0]), 0.05), float(w[1])


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``: a struct of score (0 to 1), predicted (1 from 0.3 on) and evidence.

    Evidence lists up to five nearest examples with their similarity and label. Null and
    empty texts, and texts that share no word with any example, have none and get the toxic
    share of examples without words.
    If a column is already called ``toxicity``, the added one comes last with ``_`` appended.
    """
    kind = pa.struct([("score", pa.float64()), ("predicted", pa.int32()), ("evidence", pa.list_(pa.struct(
        [("example_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))])

    @F.arrow_udf("score double, predicted int, evidence array<struct<example_id: long, similarity: double, toxic: int>>")
    def judged(texts: pa.Array) -> pa.Array:
        known, out = model.examples.value, []
        for share, places, near in known.votes(list(known.vectors(texts))):
            chance = model.chance(share)
            out.append({"score": chance, "predicted": int(chance >= TOXIC_AT), "evidence": [
                {"example_id": int(known.ids[p]), "similarity": float(s), "toxic": int(known.toxic[p])} for p, s in zip(places[:5], near[:5])]})
        return pa.array(out, kind)

    return documents.withColumn(free_name(documents, "toxicity"), judged(F.col(text)))
