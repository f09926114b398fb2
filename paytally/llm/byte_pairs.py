"""Byte-level BPE encoding and decoding by merge ranks, in time linear in the text.

Instead of merging pairs again and again, the encoder walks a piece once: it takes the
longest token at its place, and keeps it if merging would leave the border to the token
before it alone. Otherwise it tries the next shorter token, and steps back where none
fits. Whether two tokens can stand side by side depends on these two only and is
remembered. Tokens are found by one automaton over bytes mapped to Latin-1 characters.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paytally.llm import words

#: The pattern that splits a text into pieces, which are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of texts and judged token pairs that a task remembers at most, before it starts anew.
REMEMBERED = 300_000


class BytePairs:
    """Encodes pieces by the ``ranks`` of byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = list(map(len, self.tokens))
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # longest token that a token starts with
        self.halves: dict[int, tuple[int, int]] = {}  # what a token was merged from; a byte from itself
        self.merged: dict[tuple[int, int], int] = {}
        self.adjacent: dict[int, bool] = {}
        for rank, token in enumerate(self.tokens):
            if token:
                self._learn(rank, token)
        self.automaton.make_automaton()

    def _learn(self, rank: int, token: bytes) -> None:
        starts = [self.ranks[token[:i]] for i in range(len(token) - 1, 0, -1) if token[:i] in self.ranks]
        self.shorter[rank] = starts[0] if starts else -1
        if len(token) == 1:
            self.halves[rank] = rank, rank
        for left in starts:
            right = self.ranks.get(token[len(self.tokens[left]):], rank)
            if left < rank and right < rank and left in self.halves and right in self.halves and self._judge(left, right):
                self.halves[rank], self.merged[left, right] = (left, right), rank
                break
        if rank in self.halves:  # merging never makes the other tokens
            self.automaton.add_word(token.decode("latin-1"), rank)

    def _judge(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before the merges that made both tokens.

        The tokens are taken apart, latest merge first. At each state the two parts that
        touch the border must not have a merge of their own that was due before.
        """
        due = len(self.tokens)
        while True:
            if self.merged.get((left, right), due) < due:
                return False
            inner, outer = self.halves[left][1], self.halves[right][0]
            if inner == left and outer == right:
                return True
            # Of equal merges the left one is made first, so the right one is undone first.
            if outer == right or inner != left and left > right:
                due, left = left, inner
            else:
                due, right = right + 1, outer

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids that merging by rank leaves of ``piece``."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        length, shorter, adjacent = self.lengths, self.shorter, self.adjacent
        longest = [-1] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length[token]] = token  # a later end is a longer token
        dead, out, at, last, token = set(), [], 0, -1, longest[0]
        while token >= 0:
            end = at + length[token]
            fits = end not in dead
            if fits and last >= 0:
                pair = last << 32 | token
                fits = adjacent.get(pair)
                if fits is None:
                    if len(adjacent) >= REMEMBERED:
                        adjacent.clear()
                    fits = adjacent[pair] = self._judge(last, token)
            if fits:
                out.append(token)
                at, last, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                last = out[-1] if out else -1
        return out


class PartWise:
    """Packed 32-bit ids of whole texts, from an encoder of lists of parts.

    Texts are cut only where one piece ends and another begins, whatever surrounds them: after
    a letter that a sign or white space follows, and before a space between two other characters.
    Each different part of a run of texts is looked up once, and its ids are copied to all its places.
    """

    def __init__(self, encode_parts: Callable[[list[bytes]], list[bytes]]):
        self.encode_parts, self.known = encode_parts, {}

    def encode(self, texts: pa.Array, uncut: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of successive runs of texts, end to end, and how many there are up to each text's end.

        Texts that ``uncut`` marks are encoded as one part. Null texts have no ids.
        """
        for first, run in words.chunks(texts, _RUN_BYTES):
            data, at = words.bytes_of(run)
            borders = _borders(data, at, np.zeros(len(run), bool) if uncut is None else uncut[first:first + len(run)])
            parts = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])
            found = parts.dictionary_encode()
            own = self._look_up(found.dictionary.to_pylist())
            sizes = np.fromiter(map(len, own), np.int32, len(own)) // 4
            place = found.indices.to_numpy()
            counts = sizes[place]
            ends = np.concatenate(([0], np.cumsum(counts)))
            moved = (np.cumsum(sizes) - sizes)[place] - ends[:-1]
            ids = np.frombuffer(b"".join(own), np.int32)[np.arange(ends[-1]) + np.repeat(moved, counts)]
            yield ids, ends[np.searchsorted(borders, at[1:])]

    def _look_up(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part; those of short parts are remembered until there are too many."""
        own = list(map(self.known.get, parts))
        new = [i for i, ids in enumerate(own) if ids is None]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        for i, ids in zip(new, self.encode_parts([parts[i] for i in new])):
            own[i] = ids
            if len(parts[i]) <= 64 and len(self.known) < REMEMBERED:
                self.known[parts[i]] = ids
        return own


def _borders(data: np.ndarray, at: np.ndarray, uncut: np.ndarray) -> np.ndarray:
    """Where parts start, and the end of the last one."""
    border = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        kind = _KINDS[data]
        # second bytes of Latin letters with accents; those that also end a multiplication or division sign are left out
        kind[1:][(kind[:-1] == _ACCENTED) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = _LETTER
        solid = (kind == _SIGN) | (kind == _LETTER)
        border[1:-1] = (kind[:-1] == _LETTER) & (kind[1:] <= _SIGN)
        border[1:-2] |= (data[1:-1] == 32) & solid[:-2] & (solid[2:] | (kind[2:] == _ACCENTED))
    for i in np.flatnonzero(uncut):
        border[at[i]:at[i + 1]] = False
    border[at] = True
    return np.flatnonzero(border)


_PIECES = regex.compile(PIECES)
_RUN_BYTES = 1 << 22
_SIGN, _LETTER, _ACCENTED = 1, 2, 3
#: Bytes by kind: ASCII white space and control characters are 0, first bytes of U+00C0 to U+023F 3, other non-ASCII bytes 4.
_KINDS = np.array([_ACCENTED if 0xC3 <= b <= 0xC8 else 4 if b > 127 else _LETTER if chr(b).isalpha() else int(32 < b < 127) for b in range(256)], np.uint8)


class _Vocabulary:
    """Ranks as sent to the tasks; each Python worker builds its encoder once, on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def encoder(self) -> PartWise:
        if "_encoder" not in self.__dict__:
            pairs = BytePairs(self.ranks)
            ids = lambda part: chain.from_iterable(pairs.encode_piece(piece.encode()) for piece in _PIECES.findall(part.decode()))
            self._encoder = PartWise(lambda parts: [array("i", ids(part)).tobytes() for part in parts])
        return self._encoder

    def tokens(self) -> pa.Array:
        if "_tokens" not in self.__dict__:
            by_rank = {rank: token for token, rank in self.ranks.items()}
            self._tokens = pa.array(map(by_rank.get, range(max(by_rank, default=-1) + 1)), pa.large_binary())
        return self._tokens

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a text file of base64 tokens and their ranks, read where the session was started."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteLevelTokenizer:
    """Column functions that encode texts to ids and decode ids to bytes."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._held = spark.sparkContext.broadcast(_Vocabulary(ranks))

    def encode(self, text: Column) -> Column:
        """Ids of each whole text as an array; null and empty texts have none. Special tokens are ordinary text."""
        held = self._held

        def encoded(texts: pa.Array) -> pa.Array:
            return packed_lists(held.value.encoder().encode(texts))

        # Spark repeats a deterministic function inside each one that takes its result, such as decode.
        return F.arrow_udf(encoded, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for; they need not be valid UTF-8. Null gives null."""
        held = self._held

        def decoded(lists: pa.Array) -> pa.Array:
            # the tokens of all ids lie end to end in one buffer, and each text is a part of it
            ends = lists.offsets.to_numpy()
            spelled = held.value.tokens().take(lists.values.slice(ends[0], ends[-1] - ends[0]))
            if spelled.null_count:
                raise ValueError("an id stands for no token")
            _, token_ends, data = spelled.buffers()
            text_ends = np.frombuffer(token_ends, np.int64, len(spelled) + 1)[ends - ends[0]]
            texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(text_ends), data])
            return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.large_binary())).cast(pa.binary())

        return F.arrow_udf(decoded, "binary")(ids)


def packed_lists(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """An Arrow list array from runs of 32-bit integers and the ends of the lists in them; the integers are held once."""
    values, ends = bytearray(), [np.zeros(1, np.int64)]
    for own, own_ends in runs:
        ends.append(own_ends + len(values) // 4)
        values += own.data
    ends = np.concatenate(ends)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(values)]))
