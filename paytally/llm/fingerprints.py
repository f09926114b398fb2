"""Fingerprints of texts from closed syncmers, for matching passages by place.

A text's words are hashed, and every run of five consecutive words is looked at. Its inner
runs of two words are ranked by their hashes, and the run is an anchor if the least inner
run lies at its start or its end. This depends on the five words alone, so a passage has
the same anchors wherever it stands, and an edit changes only anchors that touch it. Two
neighbouring anchors are at most three words apart.

A mark is an anchor's hash with its distance from the anchor before it, so a mark is
shared only where two texts hold the same two anchors equally far apart. The fingerprint
spells the marks in the order of the text, eight hexadecimal digits each.

Everything is a column expression of built-in functions. Null and empty texts have no
marks; texts of one to six words, which may lack an anchor, have one mark for their whole
word sequence. Letter case counts, white space doesn't. In scripts written without spaces, a word ends after each character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of an anchor, and of the inner runs whose least one has to lie at an edge.
RUN, INNER = 5, 2
#: Blocks of scripts that don't put spaces between words: Thai and Lao, Burmese, Khmer, kana, ideographs.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def marks(text: Column) -> Column:
    """The text's marks as integers, in order; see the module's description."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), rf"\s+|(?<={UNSPACED})"), "")
    return _given(F.transform(words, lambda w: F.xxhash64(w)), _marks_of_words)


def _marks_of_words(words: Column) -> Column:
    n = F.size(words)
    pairs = F.transform(F.sequence(F.lit(0), n - INNER), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))
    anchors = lambda inner: F.filter(F.sequence(F.lit(0), n - RUN), lambda i: F.least(F.get(inner, i), F.get(inner, i + (RUN - INNER)))
                                     <= F.least(*[F.get(inner, i + k) for k in range(1, RUN - INNER)]))
    spelled = lambda at: F.transform(at, lambda i, k: _mark(F.slice(words, i + 1, RUN), F.when(k > 0, i - F.get(at, k - 1)).otherwise(0)))
    return (F.when(n >= 2 * RUN - INNER - 1, _given(_given(pairs, anchors), spelled))
            .when(n > 0, F.array(_mark(words, F.lit(0)))).otherwise(F.array().cast("array<int>")))


def _mark(words: Column, distance: Column) -> Column:
    """A 30-bit hash of some words, and the distance (0 to 3) in the two low bits."""
    return F.hash(words).bitwiseAND(F.lit(-4)).bitwiseOR(distance)


def fingerprint(marks: Column) -> Column:
    """Marks as text: eight hexadecimal digits each, empty for a text without words."""
    return F.array_join(F.transform(marks, lambda m: F.right(F.concat(F.lit("0000000"), F.hex(m)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of two texts' distinct marks that both have, from 0 to 1; 1 if neither has any."""
    return _given(F.struct(F.array_distinct(a).alias("a"), F.array_distinct(b).alias("b")), lambda s: _given(
        F.size(F.array_intersect(s["a"], s["b"])), lambda common: F.when(F.size(s["a"]) + F.size(s["b"]) == 0, 1.0)
        .otherwise(common / (F.size(s["a"]) + F.size(s["b"]) - common))))
