"""Benchmark passages in training texts, found with an FM-index over each training shard.

A shard is a run of texts that a task holds at once. Its words become symbols of the
benchmark's vocabulary; any other word ends a passage, so stretches too short to hold a
benchmark window are left out before the suffixes are sorted. All windows are then
searched together, word by word from their ends, through the ranks of a wavelet matrix.
Occurrences are located by walking back to the nearest sampled suffix, and their word
ranges merge into the spans to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm import words
from paytally.llm.storage import free_name

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 19
SAMPLED = 8
#: Most characters of benchmark text that are sent to every task; a larger benchmark is refused, not cut.
MOST_BENCHMARK_CHARS = 64 << 20


class FmIndex:
    """Counts and locates sequences of symbols up to ``largest`` in ``symbols``, where 0 ends a passage and never matches."""

    def __init__(self, symbols: np.ndarray, largest: int):
        n = len(symbols)
        order = _suffix_order(symbols)
        last = symbols[order - 1]
        self.bits = max(1, largest.bit_length())
        self.size = n
        self.first = np.searchsorted(np.sort(symbols), np.arange(1 << self.bits))
        self.levels = []
        for level in range(self.bits - 1, -1, -1):
            ones = (last >> level) & 1
            zeros_before = np.concatenate(([0], np.cumsum(1 - ones)))
            self.levels.append((level, ones, zeros_before))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        self.base = self._down(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))
        # A passage's first word has no predecessor to walk to, so it is always sampled.
        self.place = np.where((order % SAMPLED == 0) | (symbols[order - 1] == 0), order, -1)

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, _, zeros in self.levels:
            at = np.where((symbol >> level) & 1, zeros[-1] + at - zeros[at], zeros[at])
        return at

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self._down(symbol, at) - self.base[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (low, high) that start with each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        live = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            low[live], high[live] = self._step(column[live], low[live]), self._step(column[live], high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in ``symbols`` of suffix rows."""
        rows, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        todo = np.arange(len(rows))
        while len(todo):
            known = self.place[rows] >= 0
            out[todo[known]] = self.place[rows[known]] + steps
            todo, rows = todo[~known], rows[~known]
            at, symbol = rows, np.zeros(len(rows), np.int64)
            for level, ones, zeros in self.levels:
                bit = ones[at]
                symbol |= bit << level
                at = np.where(bit, zeros[-1] + at - zeros[at], zeros[at])
            rows, steps = self.first[symbol] + at - self.base[symbol], steps + 1
        return out


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; every 0 is an end of its own, so no comparison runs past one."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + symbols)
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        following[ends] = 0
        key = rank * (n + int(symbols.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        width *= 2


@dataclass
class Windows:
    """Distinct benchmark windows as symbol rows by length, and the items that hold each."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[int]]]


def benchmark_windows(benchmark: DataFrame) -> Windows:
    """Windows of 13 words of each item's text; a shorter item is one window, one without words none."""
    if (size := benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) > MOST_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; split it into tables of at most {MOST_BENCHMARK_CHARS}")
    rows = benchmark.where("text is not null").select("item_id", "text").toArrow()
    held = []
    for first, run in words.chunks(rows["text"]):
        found = words.word_runs(run, words.ALPHANUMERIC)
        held += [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:])]
    vocabulary = np.unique(np.concatenate(held)) if held else np.zeros(0, np.uint64)
    windows: dict[int, dict[bytes, set[int]]] = {}
    for item, own in zip(rows["item_id"].to_pylist(), held):
        symbols = np.searchsorted(vocabulary, own) + 1
        width = min(WINDOW_WORDS, len(own))
        for i in range(len(own) - width + 1 if width else 0):
            windows.setdefault(width, {}).setdefault(symbols[i:i + width].tobytes(), set()).add(item)
    return Windows(vocabulary, {w: np.stack([np.frombuffer(k, np.int64) for k in rows]) for w, rows in windows.items()},
                   {w: [sorted(i for i in items if i is not None) for items in rows.values()] for w, rows in windows.items()})


def _passages(symbols: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Positions of the words in stretches of at least ``least`` vocabulary words of one text, each followed by -1."""
    n = len(symbols)
    known = symbols > 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens = np.flatnonzero(known & np.concatenate(([True], ~known[:-1] | edge[1:n]))[:n])
    closes = np.flatnonzero(known & np.concatenate((~known[1:] | edge[1:n], [True]))[:n]) + 1
    long = closes - opens >= least
    opens, sizes = opens[long], (closes - opens)[long] + 1
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + np.repeat(opens, sizes)
    at[ends - 1] = -1
    return at


def search_shard(texts: pa.Array, windows: Windows) -> list[dict]:
    """Per text: number of words, merged word spans of benchmark windows, words in them, and the items found."""
    found = words.word_runs(texts, words.ALPHANUMERIC)
    n, texts_at = len(found.hashes), found.offsets
    results = [{"n_words": int(b - a), "n_hit": 0, "spans": [], "items": []} for a, b in zip(texts_at[:-1], texts_at[1:])]
    if not n or not windows.by_length:
        return results
    symbols = np.minimum(np.searchsorted(windows.vocabulary, found.hashes), len(windows.vocabulary) - 1)
    symbols = np.where(windows.vocabulary[symbols] == found.hashes, symbols + 1, 0)
    at = _passages(symbols, texts_at, min(windows.by_length))
    if not len(at):
        return results
    index = FmIndex(np.where(at >= 0, symbols[at], 0), len(windows.vocabulary))
    change, items = np.zeros(n + 1, np.int64), {}
    for width, patterns in windows.by_length.items():
        low, high = index.search(patterns)
        times = high - low
        which = np.repeat(np.arange(len(patterns)), times)
        rows = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        starts = at[index.locate(rows)]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
        owner = np.searchsorted(texts_at, starts, side="right") - 1
        for text, window in np.unique(np.stack((owner, which), 1), axis=0).tolist():
            items.setdefault(text, set()).update(windows.items[width][window])
    hit = np.cumsum(change[:-1]) > 0
    for text, own in items.items():
        a, b = texts_at[text], texts_at[text + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0])))).reshape(-1, 2)
        results[text] |= {"n_hit": int(hit[a:b].sum()), "items": sorted(own), "spans": [{"start": int(x), "end": int(y)} for x, y in edges]}
    return results


_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     ("items", pa.list_(pa.int64()))])


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``contamination``: n_words, n_hit, the merged word spans to remove, and the benchmark items found.

    Words are runs of ASCII letters and digits and non-ASCII characters, letter case of A-Z
    ignored. Null and empty texts have no words. Items with a null id hit, but are not listed.
    A column already called ``contamination`` stays; the new one gets ``_`` appended.
    """
    windows = documents.sparkSession.sparkContext.broadcast(benchmark_windows(benchmark))

    def searched(texts: pa.Array) -> pa.Array:
        return pa.array([r for _, shard in words.chunks(texts, SHARD_BYTES) for r in search_shard(shard, windows.value)], _RESULT)

    kind = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<long>"
    return documents.withColumn(free_name(documents, "contamination"), F.arrow_udf(searched, kind)(F.col(text)))
