"""Quality of texts: simple counts, and the share of lines that are content.

A linear-chain conditional random field labels every line of a text as content or
boilerplate, from the line's own shape and its neighbour's label. Viterbi decoding finds
the likeliest labels of all lines together. A text is kept if most of its words are in
content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm import words
from paytally.llm.storage import free_name

#: Labelled texts that the field is fitted on at most.
EXAMPLES = 4_000
#: Longer texts are fitted as several chains of so many lines, to keep the padding small.
CHAIN_LINES = 100
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS, LEAST_CONTENT = 50, 0.5

_LINES = words.class_table(b"\n", lower=False)
_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in (
    ("symbol", SYMBOLS), ("mark", b"!?"), ("upper", bytes(range(65, 91))), ("digit", b"0123456789"), ("lower", bytes(range(97, 123))))}
FEATURES = 10


@dataclass
class TextLines:
    """Counts of one text, and the features and word counts of its lines that have words."""

    counts: tuple[int, int, int, int, int]
    features: np.ndarray
    sizes: np.ndarray


def read_lines(texts: pa.Array) -> Iterator[TextLines]:
    """Count words and lines of each text; null and empty texts have none."""
    for _, run in words.chunks(texts):
        found, lines = words.word_runs(run, words.SPACED), words.word_runs(run, _LINES)
        data = lines.data  # as given, but for line ends
        sums = {name: np.concatenate(([0], np.cumsum(table[data]))) for name, table in _IS.items()}
        first_bytes = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        word_chars = np.concatenate(([0], np.cumsum(first_bytes[found.ends] - first_bytes[found.starts])))
        triples = words.window_hashes(found.hashes, 3)
        again = np.zeros(len(found.hashes) + 1, np.int64)
        if len(found.hashes) > 2:
            again[3:] = np.cumsum((found.hashes[2:] == found.hashes[1:-1]) | (found.hashes[2:] == found.hashes[:-2]))
        byte_at = np.concatenate((found.starts, [len(data)]))
        low = np.searchsorted(found.starts, lines.starts)
        high = np.searchsorted(found.starts, lines.ends)
        texts_at = np.cumsum([0] + [len(t.as_buffer()) if t.is_valid else 0 for t in run])
        for i, (a, b, x, y) in enumerate(zip(found.offsets[:-1], found.offsets[1:], lines.offsets[:-1], lines.offsets[1:])):
            held = np.arange(x, y)[high[x:y] > low[x:y]]
            _, first = np.unique(lines.hashes[held], return_index=True)
            copy = np.ones(len(held), bool)
            copy[first] = False
            sizes = high[held] - low[held]
            start, end = lines.starts[held], lines.ends[held]
            share = lambda name: (sums[name][end] - sums[name][start]) / (end - start)
            chars = (word_chars[high[held]] - word_chars[low[held]]) / np.maximum(sizes, 1)
            features = np.stack((np.ones(len(held)), np.log1p(sizes) / 4, 10 * share("symbol"), 10 * share("mark"), share("upper"), share("digit"),
                                 share("lower"), (again[high[held]] - again[low[held]]) / np.maximum(sizes, 1), copy, chars / 10), 1)
            counts = (int(b - a), int(word_chars[b] - word_chars[a]), int(sums["symbol"][texts_at[i + 1]] - sums["symbol"][texts_at[i]]),
                      int(copy.sum()), _repeated(triples[a:max(a, b - 2)]))
            yield TextLines(counts, features, sizes)


def _repeated(triples: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(triples) < 2:
        return 0
    order = np.argsort(triples, kind="stable")
    same = triples[order][1:] == triples[order][:-1]
    twice = np.zeros(len(triples) + 2, bool)
    for side in (order[1:][same], order[:-1][same]):
        for step in range(3):
            twice[side + step] = True
    return int(twice.sum())


@dataclass
class LineField:
    """Weights of a conditional random field with the labels boilerplate (0) and content (1)."""

    weights: np.ndarray  # feature x label
    moves: np.ndarray  # label x next label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of consecutive lines, by Viterbi's algorithm; ties go to content."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.moves.tolist()
        back, (boiler, content) = [], scores[0]
        for to_boiler, to_content in scores[1:]:
            from_b, from_c = (boiler + bb, boiler + bc), (content + cb, content + cc)
            back.append((int(from_c[0] >= from_b[0]), int(from_c[1] >= from_b[1])))
            boiler, content = max(from_b[0], from_c[0]) + to_boiler, max(from_b[1], from_c[1]) + to_content
        labels = [int(content >= boiler)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])

    def content_share(self, text: TextLines) -> float:
        return float(self.decode(text.features) @ text.sizes / text.sizes.sum()) if len(text.sizes) else 0.0


def fit(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> LineField:
    """Fit the field on at most ``examples`` labelled texts (doc_id, quality), all lines of each.

    Lines take the label of their text; what good and bad texts share evens out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [t.features.astype("<f8").tobytes() for t in read_lines(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(held, pa.binary())], names=["quality", "lines"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text") \
        .mapInArrow(lines, "quality int, lines binary").toArrow()
    texts = [(np.frombuffer(x.as_buffer(), "<f8").reshape(-1, FEATURES), q.as_py()) for q, x in zip(*rows.columns)]
    return _fitted([(x[a:a + CHAIN_LINES], q, len(x[a:a + CHAIN_LINES]) / len(x)) for x, q in texts for a in range(0, len(x), CHAIN_LINES)])


def _fitted(held: list[tuple[np.ndarray, int, float]], rounds: int = 150) -> LineField:
    """Maximum likelihood by gradient ascent; forward and backward sums run over all chains at once.

    A chain has the features of its lines, its text's label and its share of the text's lines.
    """
    field = LineField(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    if not held:
        return field
    most = max(len(x) for x, _, _ in held)
    lines, good = np.zeros((most, len(held), FEATURES)), np.array([q for _, q, _ in held])
    there = np.zeros((most, len(held)))
    for i, (x, _, _) in enumerate(held):
        lines[:len(x), i], there[:len(x), i] = x, 1
    lines = lines.reshape(-1, FEATURES)
    share = np.array([s for _, _, s in held])
    use = there * share * np.where(good == 1, 0.5 / max(share[good == 1].sum(), 1), 0.5 / max(share[good == 0].sum(), 1)) / there.sum(0)
    truth = np.stack((good == 0, good == 1)).astype(float)[:, None]  # label x line x text, as all arrays below
    for _ in range(rounds):
        scores, moves = np.exp(np.clip(lines @ field.weights, -20, 20)).T.reshape(2, most, -1).copy(), np.exp(field.moves)
        ahead, behind = np.ones_like(scores), np.ones_like(scores)
        for t in range(most):
            step = scores[:, t] * (moves.T @ ahead[:, t - 1] if t else 1)
            ahead[:, t] = step / step.sum(0)
        for t in range(most - 2, -1, -1):
            step = moves @ (scores[:, t + 1] * behind[:, t + 1])
            behind[:, t] = np.where(there[t + 1] > 0, step / step.sum(0), 1)
        chance = ahead * behind
        chance /= chance.sum(0)
        pair = ahead[:, None, :-1] * moves[:, :, None, None] * (scores * behind)[None, :, 1:]
        pair /= pair.sum((0, 1))
        field.weights += 4 * (lines.T @ (use * (truth - chance)).reshape(2, -1).T - 1e-4 * field.weights)
        field.moves += ((truth[:, None] * truth - pair) * use[1:]).sum((2, 3)) - 1e-3 * field.moves
    return field


_KIND = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double, base_failed boolean, kept boolean"
_KIND_TYPE = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                       + [("content_share", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def judge(documents: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add ``quality``: counts of the text, the share of words in content lines, and whether to keep it.

    Texts under 50 words, and texts with over half of their words in repeated three-word
    windows, fail whatever their lines are; so do null and empty texts. A column already
    called ``quality`` stays; the new one gets ``_`` appended.
    """
    held = documents.sparkSession.sparkContext.broadcast(field)

    def judged(texts: pa.Array) -> pa.Array:
        out = []
        for t in read_lines(texts):
            share = held.value.content_share(t)
            failed = t.counts[0] < LEAST_WORDS or 100 * t.counts[4] > 50 * t.counts[0]
            out.append((*t.counts, share, failed, not failed and share >= LEAST_CONTENT))
        return pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out), _KIND_TYPE)], fields=list(_KIND_TYPE)) \
            if out else pa.array([], _KIND_TYPE)

    return documents.withColumn(free_name(documents, "quality"), F.arrow_udf(judged, _KIND)(F.col(text)))
