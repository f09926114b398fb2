"""Fingerprints against a plain search for anchors, and what edits do to them. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from paytally.llm.fingerprints import fingerprint, likeness, marks

rng = random.Random(13)


def prose(n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5))) for _ in range(n))


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", marks(F.col("text")).alias("m"))
    return {r.id: r.m for r in rows.collect()}


def anchor_places(words: list[str]) -> list[int]:
    """Runs of five words whose least pair of words, by hash, is the first or the last one."""
    code = lambda value, seed: xxhash.xxh64(value, seed=seed % 2**64).intdigest()
    signed = lambda h: h - 2**64 if h >= 2**63 else h
    single = [signed(code(w.encode(), 42)) for w in words]
    pairs = [signed(code(b.to_bytes(8, "little", signed=True), code(a.to_bytes(8, "little", signed=True), 42))) for a, b in zip(single, single[1:])]
    return [i for i in range(len(words) - 4) if min(pairs[i:i + 4]) in (pairs[i], pairs[i + 3])]


def test_anchors_are_closed_syncmers_and_at_most_three_words_apart(spark):
    texts = [prose(n) for n in (7, 8, 9, 40, 700)] + ["so " * 30, "a b " * 20]
    for i, own in found(spark, texts).items():
        places = anchor_places(texts[i].split())
        assert [m & 3 for m in own] == [0] + [b - a for a, b in zip(places, places[1:])] and len(own) == len(places)
        assert max(m & 3 for m in own) <= 3 and all(b - a <= 3 for a, b in zip(places, places[1:]))


def test_a_passage_has_the_same_marks_wherever_it_stands(spark):
    passage = prose(60)
    alone, within = found(spark, [passage, prose(31) + "\n\n" + passage.replace(" ", " \t") + " " + prose(17)]).values()
    at = within.index(alone[1])
    assert within[at:at + len(alone) - 1] == alone[1:]


def test_likeness_falls_with_edits_and_is_nothing_for_other_texts(spark):
    text = prose(400)
    words = text.split()
    near = " ".join(words[:200] + ["edited"] + words[201:])
    rows = [(text, text), (text, near), (text, prose(400)), (None, ""), ("", "one"), ("one two", " one\ttwo "), ("\n", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(likeness(marks(F.col("a")), marks(F.col("b")))).collect()]
    assert got[0] == 1 and 0.95 < got[1] < 1 and got[2] == 0 and got[3:] == [1, 0, 1, 1]


@pytest.mark.parametrize("text,n", [(None, 0), ("", 0), (" \n ", 0), ("one two", 1), ("x" * 100_000, 1), ("一二三四", 1), ("ab " * 50_000, 49_996)])
def test_odd_texts_have_defined_fingerprints(spark, text, n):
    row = spark.createDataFrame([(text,)], "text string").select(fingerprint(marks(F.col("text")))).first()
    assert len(row[0]) == 8 * n


def test_unspaced_scripts_have_a_word_for_each_character(spark):
    one, two = found(spark, ["天地玄黃宇宙洪荒日月盈昃辰宿列張", "天 地 玄 黃 宇 宙 洪 荒 日 月 盈 昃 辰 宿 列 張"]).values()
    assert one == two and len(one) > 2
