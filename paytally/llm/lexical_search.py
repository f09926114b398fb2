"""The best documents for each of many queries, by the terms that they share.

A term counts by its rarity in the corpus and, within a document, by how often it occurs
for the document's length: its impact there. Each document is folded into a short sketch
that keeps, for each hashed coordinate, the greatest impact of the terms that fall on it.
One matrix product of sketches and queries bounds all scores from above. For each query,
documents are then scored exactly by descending bound, until the next bound is below the
worst score among the best found so far: no document after it can enter.

Queries are taken in blocks, and each block reads the documents twice: for term statistics,
and for the search. A task returns its best documents for each query, and Spark merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.words import ALPHANUMERIC, chunks, mix, word_runs

#: Coordinates of a sketch.
WIDTH = 1024
#: Documents that are bounded together, and that are scored together.
GROUP, STEP = 2048, 32
#: Queries that one pass over the documents answers, on average.
BLOCK = 1000
#: Parts in which a query's best documents are merged first.
MERGES = 64
_NO_ID = -(1 << 63)


@dataclass
class Terms:
    """Distinct terms of some texts: the text's position, the term's hash and its count; and all texts' lengths."""

    owner: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_terms: np.ndarray


def count_terms(texts: pa.Array) -> Terms:
    found = word_runs(texts, ALPHANUMERIC)
    n_terms = np.diff(found.offsets)
    owner = np.repeat(np.arange(len(n_terms)), n_terms)
    _, first, count = np.unique(found.hashes ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    return Terms(owner[first], found.hashes[first], count, n_terms)


@dataclass
class Queries:
    """Queries as positions in a sorted vocabulary; once fitted, with the terms' weights and the corpus's size."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray | None = None
    n_documents: int = 0
    n_terms: int = 0

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are in the vocabulary, and where."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == terms)
        return known, at[known]

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Impact, up to a million, of terms that occur ``count`` times in documents of ``length`` terms."""
        damping = 10 + 90 * length * self.n_documents // self.n_terms
        return 1_000_000_000 * count // (1000 * count + 8 * damping)


def _coordinates(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(WIDTH)).astype(np.int64)


def parse(texts: list[list[str | None]]) -> Queries:
    """Queries of one or more texts each."""
    hashes = [np.unique(word_runs(pa.array(own, pa.string()), ALPHANUMERIC).hashes) for own in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    return Queries(vocabulary, [np.searchsorted(vocabulary, h) for h in hashes])


def fit(documents: DataFrame, queries: Queries, text: str = "text") -> Queries:
    """Add the statistics of all ``documents``: their number and length, and each query term's weight."""
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size + 2, np.int64)  # last: documents with terms, and all terms
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                found = count_terms(part)
                holders[:size] += np.bincount(queries.places(found.term)[1], minlength=size)
                holders[size:] += (found.n_terms > 0).sum(), found.n_terms.sum()
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held])], ["at", "n"])

    holders = np.zeros(size + 2, np.int64)
    for row in documents.select(text).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        holders[row["at"]] = row["n"]
    *holders, n_documents, n_terms = holders.tolist()
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders]
    return Queries(queries.vocabulary, queries.terms, np.array(weights, np.int64), n_documents, n_terms)


class Searcher:
    """The best ``k`` documents of one task for every query, over groups of documents."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        self.lookups = np.zeros((WIDTH, len(queries.terms)))
        coordinates = _coordinates(queries.vocabulary)
        for q, own in enumerate(queries.terms):
            np.add.at(self.lookups[:, q], coordinates[own], queries.weights[own])
        self.used = np.flatnonzero(self.lookups.any(axis=1))
        self.lookups = self.lookups[self.used]

    def add(self, ids: np.ndarray, parts: list[Terms]) -> None:
        """Search a group of documents, given as the terms of consecutive parts of it."""
        starts = np.cumsum([0, *(len(p.n_terms) for p in parts)])
        owner = np.concatenate([p.owner + s for p, s in zip(parts, starts)])
        term, count = (np.concatenate([getattr(p, name) for p in parts]) for name in ("term", "count"))
        impact = self.queries.impacts(count, np.concatenate([p.n_terms for p in parts])[owner])
        sketches = np.zeros((len(ids), WIDTH))
        np.maximum.at(sketches.reshape(-1), owner * WIDTH + _coordinates(term), impact.astype(float))
        bounds = sketches[:, self.used] @ self.lookups  # whole numbers below 2^53: exact
        known, place = self.queries.places(term)
        if not len(place):
            return  # bounds can be above 0 even so, since terms share coordinates
        keys = owner[known] * len(self.queries.vocabulary) + place
        order = np.argsort(keys)
        keys, impact = keys[order], impact[known][order]
        for q in np.flatnonzero(bounds.any(axis=0)):
            self._search(q, ids, bounds[:, q], keys, impact)

    def _search(self, q: int, ids: np.ndarray, bounds: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> None:
        own, (scores, found) = self.queries.terms[q], self.best[q]
        least = max(1, scores[-1] if len(scores) == self.k else 1)
        able = np.flatnonzero(bounds >= least)
        able = able[np.argsort(-bounds[able])]
        for at in range(0, len(able), STEP):
            step = able[at:at + STEP]
            if len(scores) == self.k and bounds[step[0]] < scores[-1]:
                break
            wanted = step[:, None] * len(self.queries.vocabulary) + own
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            exact = (np.where(keys[place] == wanted, impact[place], 0) * self.queries.weights[own]).sum(axis=1)
            scores, found = np.concatenate([scores, exact]), np.concatenate([found, ids[step]])
            order = np.lexsort((found, -scores))[:self.k]
            order = order[scores[order] > 0]
            scores, found = scores[order], found[order]
        self.best[q] = scores, found


def _best_of_task(queries: Queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, ids, parts, held = Searcher(queries, k), [], [], 0
        for batch in batches:
            own = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for first, part in chunks(batch.column(1)):
                ids.append(own[first:first + len(part)])
                parts.append(count_terms(part))
                held += len(part)
                if held >= GROUP:
                    searcher.add(np.concatenate(ids), parts)
                    ids, parts, held = [], [], 0
        if held:
            searcher.add(np.concatenate(ids), parts)
        query = np.repeat(np.arange(len(searcher.best)), [len(s) for s, _ in searcher.best])
        scores, found = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in searcher.best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found, mask=found == _NO_ID), pa.array(scores)], ["query", "id", "score"])

    return search


def search(documents: DataFrame, items: DataFrame, k: int = 10, text: str = "text", document_id: str = "doc_id",
           item_id: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item id, rank from 1, document id, score.

    Equal scores rank by ascending document id, a null id first; rows that repeat an id rank
    each for themselves. Document ids are whole numbers. Rows of ``items`` with the same id, null included, are
    one query with all their terms. Texts without terms match nothing. A block of items has
    to fit into the driver.
    """
    spark = items.sparkSession
    n_blocks = max(1, -(-items.count() // BLOCK))
    whole = F.lit(0).cast("long")
    result = spark.createDataFrame([], items.select(F.col(item_id), F.lit(0).alias("rank"), whole.alias(document_id), whole.alias("score")).schema)
    for block in range(n_blocks):
        own: dict = {}
        for row in items.where(F.pmod(F.xxhash64(item_id), F.lit(n_blocks)) == block).select(item_id, text).collect():
            own.setdefault(row[0], []).append(row[1])
        queries = parse(list(own.values()))
        if not len(queries.vocabulary):
            continue
        queries = fit(documents, queries, text)
        found = documents.select(F.col(document_id).cast("long"), text).mapInArrow(_best_of_task(queries, k), "query long, id long, score long")
        found = found.withColumn("merge", F.pmod(F.xxhash64("id"), F.lit(MERGES)))
        for group in (["query", "merge"], ["query"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(own)), items.select(whole.alias("query"), F.col(item_id).alias("item")).schema)
        result = result.union(found.join(F.broadcast(names), "query").select("item", "rank", "id", "score"))
    return result
