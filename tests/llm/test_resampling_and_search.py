"""Resampling and ranked search against plain versions of their rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paytally.llm import lexical_search, resampling

rng = random.Random(11)
VOCABULARY = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(300)] + ["é", "中文", "Über"]


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY[:rng.choice((20, 300, 303))]) for _ in range(n))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


TEXTS = [None, "", " \n.", "one", "One, two; THREE", "\x00a\x00b", "x" * 70_000 + " tail", prose(30_000)]
TEXTS += [prose(rng.choice((5, 19, 20, 60, 300))) for _ in range(150)]
TEXTS += [TEXTS[-1]] * 5
ITEMS = [(1, prose(20)), (2, None), (3, "..."), (4, TEXTS[-1]), (None, "one TWO two"), (6, "unknownword"), (4, prose(5)), (7, "é 中文 tail"), (7, "é 中文 tail")]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"importance": F.lit("taken"), "rank": F.lit(0), "id": F.lit("x")}).repartition(5)


def features(text: str | None) -> list[int]:
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_come_from_crcs_of_prefixes():
    n_words, runs = resampling.run_crcs(pa.array(TEXTS, pa.string()))
    assert n_words.tolist() == [len(words_of(t)) for t in TEXTS]
    for width, (owner, crcs) in enumerate(runs, start=1):
        split = [words_of(t) for t in TEXTS]
        wanted = [(i, zlib.crc32(" ".join(w[k:k + width]).encode())) for i, w in enumerate(split) for k in range(len(w) - width + 1)]
        assert list(zip(owner.tolist(), crcs.tolist())) == wanted


@pytest.mark.parametrize("percent", [5, 100])
def test_draw_equals_a_plain_one(spark, percent):
    docs = frame(spark, TEXTS)
    target = [TEXTS[20], TEXTS[30], None, "One, two"]
    own, wanted = (Counter(b for t in texts for b in features(t)) for texts in (TEXTS, target))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
    scores = {}
    for i, text in enumerate(TEXTS):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(text)))
        scores[i] = (len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, t in enumerate(TEXTS) if len(words_of(t)) >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:percent * len(able) // 100], start=1)}
    weighed = resampling.weigh(docs, resampling.fit(docs, frame(spark, target)))
    drawn = resampling.draw(weighed.drop("text"), percent, importance="importance_")
    assert drawn.columns == ["doc_id", "importance", "rank", "id", "importance_", "score", "rank_"]
    found = {r.doc_id: ((r.importance_.n_features, r.importance_.weight, r.score), r.rank_) for r in drawn.collect()}
    assert found == {i: (s, ranks.get(i)) for i, s in scores.items()}


def plain_search(texts, items, k):
    split = [Counter(words_of(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, split)), sum(c.total() for c in split)
    holders = Counter(w for c in split for w in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words_of(text))
    for item, own in terms.items():
        scores = []
        for i, c in enumerate(split):
            m = 10 + (90 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w in own if c[w])
            scores += [(-score, i)] if score else []
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], start=1))


@pytest.mark.parametrize("group,step,block", [(2048, 32, 1000), (7, 2, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, group, step, block):
    for name, value in (("GROUP", group), ("STEP", step), ("BLOCK", block)):
        monkeypatch.setattr(lexical_search, name, value)
    found = lexical_search.search(frame(spark, TEXTS), spark.createDataFrame(ITEMS, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(TEXTS, ITEMS, 10), key=str)


def test_bounds_spare_most_documents_an_exact_score(monkeypatch):
    terms = lexical_search.count_terms(pa.array([prose(200) for _ in range(2000)]))
    queries = lexical_search.parse([[prose(8)]])
    fitted = lexical_search.Queries(queries.vocabulary, queries.terms, np.full(len(queries.vocabulary), 3000), 2000, 400_000)
    searcher, scored = lexical_search.Searcher(fitted, 10), []
    plain = np.where
    monkeypatch.setattr(np, "where", lambda *a: scored.append(len(a[0])) or plain(*a))
    searcher.add(np.arange(2000), [terms])
    assert len(searcher.best[0][0]) == 10 and sum(scored) < 1000


def test_documents_without_any_searched_term_are_passed_over():
    queries = lexical_search.parse([["unknownword"]])
    searcher = lexical_search.Searcher(lexical_search.Queries(queries.vocabulary, queries.terms, np.array([3000]), 1, 5000), 10)
    searcher.add(np.array([1]), [lexical_search.count_terms(pa.array([" ".join(f"w{i}" for i in range(5000))]))])
    assert not len(searcher.best[0][0])
