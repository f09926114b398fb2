"""Token ids in compact binary blocks, written in document order and read back.

A range coder codes each block of ids in many lanes side by side, with array operations.
What it expects comes from three models that all lanes share: how often each id has
occurred, which id came last after the id before, and which after the two ids before.
Mixed by adding their counts, they tell how likely either expected id is, or else another
id that has occurred, or a new one. Coder and decoder renew the models after the same
steps. Blocks start from the same state and carry a checksum, so each can be read alone.
A table of frames holds whole documents: Spark commits its files, so that lost tasks
leave no halves behind.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytally.llm.byte_pairs import PartWise
from paytally.llm.storage import keep, running_before

FRAME_IDS, BLOCK_IDS, LANES = 1 << 19, 1 << 20, 2_048
_IDS = 1 << 16
_HEAD = struct.Struct("<III")  # ids, bytes that follow, checksum
_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)
_CHANCES = 12  # binary logarithm of what the chances of all outcomes add up to
_SECOND, _FIRST, _SEEN, _NEW = range(4)  # outcomes: expected after two ids, after one, seen before, new


class _Models:
    """What the ids of a block so far tell about the next ones; coder and decoder feed it the same ids."""

    def __init__(self):
        self.expected = [np.zeros(_IDS, np.int32) for _ in range(2)]  # id and its reliability (0 to 3)
        self.whole, self.by = np.ones(4, np.int64), [np.ones((4, 4), np.int64) for _ in range(2)]
        self.counts = np.zeros(_IDS, np.int64)
        self._renew()

    def _renew(self) -> None:
        mixed = self.whole + 2 * (self.by[0] + self.by[1][:, None])
        mixed[0, :, _SECOND] = mixed[:, 0, _FIRST] = 0
        chances = 1 + mixed * ((1 << _CHANCES) - 4) // mixed.sum(2, keepdims=True)
        chances[..., _SEEN] += (1 << _CHANCES) - chances.sum(2)
        self.below, self.chances = (np.cumsum(chances, 2) - chances).ravel().astype(np.uint64), chances.ravel().astype(np.uint64)
        self.outcomes = np.repeat(np.arange(64, dtype=np.uint8), chances.ravel())
        self.starts = np.cumsum(self.counts) - self.counts
        self.seen = np.repeat(np.arange(_IDS, dtype=np.uint16), self.counts) if self.counts.any() else np.zeros(1, np.uint16)
        self.totals = np.array([1, 1, len(self.seen), _IDS], np.uint64)

    @staticmethod
    def _places(before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return before, (before * 40503 + earlier * 30011 >> 3) & _IDS - 1

    def expect(self, before: np.ndarray, earlier: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Both expected ids with their reliabilities, and the row of chances that these select."""
        held = [own[place] for own, place in zip(self.expected, self._places(before, earlier))]
        return held, held[1] >> 16 << 2 | held[0] >> 16

    def outcome(self, held: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
        first, second = ((own >> 16 > 0) & (own & _IDS - 1 == ids) for own in held)
        return np.where(second, _SECOND, np.where(first, _FIRST, np.where(self.counts[ids] > 0, _SEEN, _NEW)))

    def learn(self, before: np.ndarray, earlier: np.ndarray, ids: np.ndarray) -> None:
        held, _ = self.expect(before, earlier)
        outcome = self.outcome(held, ids)
        self.whole += np.bincount(outcome, minlength=4)
        for own, by, expected, place in zip(held, self.by, self.expected, self._places(before, earlier)):
            id_, trust = own & _IDS - 1, own >> 16
            by += np.bincount(trust << 2 | outcome, minlength=16).reshape(4, 4)
            right = id_ == ids
            stays = right | (trust > 1)
            after = np.where(stays, id_, ids) | np.where(right, np.minimum(trust + 1, 3), np.where(stays, trust - 1, 1)) << 16
            last = np.zeros(_IDS, np.int64)
            np.maximum.at(last, place, np.arange(1, len(ids) + 1))
            met = np.flatnonzero(last)
            expected[met] = after[last[met] - 1]
        self.counts += np.bincount(ids, minlength=_IDS)
        self._renew()


def _layout(ids: int) -> tuple[int, int, list[tuple[int, int]]]:
    """Lanes and steps of a block, and the runs of steps after which the models are renewed."""
    lanes = min(LANES, max(1, ids // 64))
    steps, runs = -(-ids // lanes), [(0, 0)]
    while runs[-1][1] < steps:
        start = runs[-1][1]
        runs.append((start, min(steps, start + min(16, max(1, start)))))
    return lanes, steps, runs[1:]


def _settle(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose upper 32 bits can be written; where they are not yet certain, the span is cut until they are."""
    small = np.flatnonzero(span <= _LOW)
    start = low[small]
    open_ = (start ^ (start + span[small])) > _LOW
    span[small[open_]] = (np.uint64(0) - start[open_]) & _LOW
    return small


def _encode_block(ids: np.ndarray) -> bytes:
    if len(ids) > BLOCK_IDS or ids.max(initial=0) >= _IDS:
        raise ValueError(f"a block holds at most {BLOCK_IDS} ids, all below {_IDS}")
    lanes, steps, runs = _layout(len(ids))
    laid = np.zeros((steps + 2, lanes), np.int64)
    laid[2:] = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps).T
    models, low, span = _Models(), np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    rows, words, filled = np.arange(lanes), np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    for start, stop in runs:
        earlier, before, now = (laid[start + i:stop + i] for i in range(3))
        held, row = models.expect(before, earlier)
        outcome = models.outcome(held, now)
        at, seen = row << 2 | outcome, outcome == _SEEN
        inner = np.where(seen, models.starts[now], np.where(outcome == _NEW, now, 0)).astype(np.uint64)
        width = np.where(seen, models.counts[now], 1).astype(np.uint64)
        for below, chance, total, place, size in zip(models.below[at], models.chances[at], models.totals[outcome], inner, width):
            step = span >> np.uint64(_CHANCES)
            low += below * step
            step = step * chance // total
            low += place * step
            span = step * size
            ready = _settle(low, span)
            words[ready, filled[ready]] = low[ready] >> _WORD
            filled[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD
        if stop < steps:
            models.learn(before.ravel(), earlier.ravel(), now.ravel())
    words[rows, filled], words[rows, filled + 1] = low >> _WORD, low & _LOW
    filled += 2
    packed = filled.astype("<u2").tobytes() + words[np.arange(steps + 2) < filled[:, None]].astype("<u4").tobytes()
    return _HEAD.pack(len(ids), len(packed), zlib.crc32(packed)) + packed


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of ids under 65,536, each to bytes that ``decode_blocks`` can read alone."""
    return [_encode_block(ids) for ids in blocks]


def split_blocks(data: bytes) -> list[bytes]:
    """The blocks of a run of coded blocks."""
    out, at = [], 0
    while at < len(data):
        end = at + _HEAD.size + _HEAD.unpack_from(data, at)[1]
        out.append(data[at:end])
        at = end
    return out


def _decode_block(block: bytes) -> np.ndarray:
    size, _, check = _HEAD.unpack_from(block)
    if zlib.crc32(memoryview(block)[_HEAD.size:]) != check:
        raise ValueError("a block of token ids is damaged: its checksum disagrees")
    lanes, steps, runs = _layout(size)
    filled = np.frombuffer(block, "<u2", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=_HEAD.size + 2 * lanes).astype(np.uint64)
    used = np.cumsum(filled) - filled
    models, low, span = _Models(), np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    code, laid = words[used] << _WORD | words[used + 1], np.zeros((steps + 2, lanes), np.int64)
    used += 2
    for start, stop in runs:
        for t in range(start, stop):
            held, row = models.expect(laid[t + 1], laid[t])
            step = span >> np.uint64(_CHANCES)
            at = models.outcomes[row << _CHANCES | ((code - low) // step).astype(np.int64)]
            outcome = at & 3
            low += models.below[at] * step
            step = step * models.chances[at] // models.totals[outcome]
            place = ((code - low) // step).astype(np.int64)
            now, size_ = place.copy(), np.ones(lanes, np.int64)
            for kind, own in ((_FIRST, held[0]), (_SECOND, held[1])):
                hit = np.flatnonzero(outcome == kind)
                now[hit] = own[hit] & _IDS - 1
            seen = np.flatnonzero(outcome == _SEEN)
            now[seen] = ids = models.seen[place[seen]]
            place[seen], size_[seen] = models.starts[ids], models.counts[ids]
            laid[t + 2] = now
            low += place.astype(np.uint64) * step
            span = step * size_.astype(np.uint64)
            ready = _settle(low, span)
            code[ready] = code[ready] << _WORD | words[used[ready]]
            used[ready] += 1
            low[ready] <<= _WORD
            span[ready] <<= _WORD
        if stop < steps:
            models.learn(*(laid[start + i:stop + i].ravel() for i in (1, 0, 2)))
    return laid[2:].T.ravel()[:size]


def decode_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each coded block; raises ValueError where a checksum disagrees."""
    return [_decode_block(block) for block in blocks]


class _Encoder:
    """A tokenizer as sent to the tasks; each Python worker loads it once, on first use."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As ``PartWise.encode``; special tokens in a text become their own ids."""
        if "_parts" not in self.__dict__:
            self._whole = Tokenizer.from_str(self.definition)
            self._pieces = Tokenizer(self._whole.model)
            self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
            self._special_words = [s for s in self._special if _WORD_PART.fullmatch(s)]
            self._parts = PartWise(self._ids)
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return self._parts.encode(texts, special)

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """Parts of one word each need no splitting: the model takes them all at once, spelled as in its vocabulary."""
        texts = [part.decode() for part in parts]
        single = [i for i, text in enumerate(texts) if _WORD_PART.fullmatch(text)]
        if self._special_words:
            single = [i for i in single if not any(s in texts[i] for s in self._special_words)]
        spelled = _SPELLING[np.frombuffer(b"\n".join([parts[i] for i in single]), np.uint8)].tobytes().decode("utf-32-le").split("\n")
        found = self._pieces.encode(spelled, is_pretokenized=True, add_special_tokens=False) if single else None
        out = [b""] * len(parts)
        if found:
            ids = np.array(found.ids, np.int32).tobytes()
            ends = 4 * np.cumsum(np.bincount(found.word_ids, minlength=len(single)))
            start = 0
            for i, end in zip(single, ends.tolist()):
                out[i], start = ids[start:end], end
        for i in set(range(len(parts))).difference(single):
            out[i] = array("i", self._whole.encode(texts[i], add_special_tokens=False).ids).tobytes()
        return out


_WORD_PART = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u023f]+")
#: Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others, in ascending order, from U+0100 on.
_SPELLING = np.arange(256, dtype="<u4")
_SPELLING[[*range(33), *range(127, 161), 173]] = range(256, 324)
_SPELLING[10] = 10  # stands between parts
_FRAME = "part int, doc_ids array<long>, lengths array<int>, start long, blocks binary"


def write_tokens(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Write every document's ids and ``end_id`` as coded frames, in ascending ``doc_id`` order.

    ``definition`` is a byte-level tokenizer's JSON. Null texts are empty. Returns the
    written table of frames; ``start`` counts the ids before a frame within its part.
    """
    held = documents.sparkSession.sparkContext.broadcast(_Encoder(definition))

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, lengths, ids, size, start = [], [], [], 0, 0

        def frame() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            blocks = b"".join(encode_blocks([whole[i:i + BLOCK_IDS] for i in range(0, size, BLOCK_IDS)]))
            columns = [pa.array([part], pa.int32()), pa.array([docs], pa.list_(pa.int64())), pa.array([np.concatenate(lengths)], pa.list_(pa.int32())),
                       pa.array([start], pa.int64()), pa.array([blocks], pa.binary())]
            return pa.record_batch(columns, names=["part", "doc_ids", "lengths", "start", "blocks"])

        for batch in batches:
            part, names = batch.column(2)[0].as_py() if batch.num_rows else 0, iter(batch.column(0).to_pylist())
            for own, ends in held.value.encode(batch.column(1)):
                own = np.insert(own, ends, end_id)
                ends = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
                first = 0
                while first < len(ends) - 1:
                    last = min(len(ends) - 1, int(np.searchsorted(ends, ends[first] + FRAME_IDS - size)))
                    docs += islice(names, last - first)
                    lengths.append(np.diff(ends[first:last + 1]))
                    ids.append(own[ends[first]:ends[last]])
                    size += len(ids[-1])
                    first = last
                    if size >= FRAME_IDS:
                        yield frame()
                        docs, lengths, ids, size, start = [], [], [], 0, start + size
        if docs:
            yield frame()

    laid = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return keep(laid.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(framed, _FRAME), "tokens")


def read_tokens(frames: DataFrame) -> DataFrame:
    """Every document's ids from written frames: doc_id, start (ids of all documents before it), ids (packed 32-bit)."""
    totals = frames.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = running_before(totals, "part", "ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate(decode_blocks(split_blocks(row["blocks"]))).astype("<u4")
                ends = np.concatenate(([0], np.cumsum(row["lengths"])))
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"] + row["_before"], pa.int64()), packed],
                                      names=["doc_id", "start", "ids"])

    return frames.join(F.broadcast(before), "part").mapInArrow(decoded, "doc_id long, start long, ids binary")
