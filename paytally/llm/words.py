"""Word hashes of whole Arrow text columns, computed with array operations instead of per-word code.

A word is a run of bytes that a 256-entry class table does not mark as separators. All
separators are ASCII, so UTF-8 text can be handled as bytes. A word's hash is a
polynomial over its bytes modulo 2^64, read off prefix sums, with a final mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
CHUNK_BYTES = 1 << 19


def class_table(separators: bytes, lower: bool) -> np.ndarray:
    """Map each byte to itself, to its lower-case letter, or to 0 for a separator."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = separators[-1]  # a code that no other byte keeps, since 0 marks separators
    table[list(separators)] = 0
    return table


WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Words between white space, letter case ignored or kept.
SPACED_LOWER = class_table(WHITE_SPACE, lower=True)
SPACED = class_table(WHITE_SPACE, lower=False)
#: Runs of ASCII letters and digits and of all non-ASCII characters, letter case ignored.
ALPHANUMERIC = class_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)

# One odd 64-bit factor per byte value, so that hashes do not follow byte values.
_BYTE_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; only tables of the usual size are remembered."""
    def powers(base: np.uint64, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    if n > 2 * CHUNK_BYTES:
        return powers(_BASE, n), powers(_BASE_INVERSE, n)
    if not _powers:
        _powers.update(up=powers(_BASE, 2 * CHUNK_BYTES), down=powers(_BASE_INVERSE, 2 * CHUNK_BYTES))
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class WordRuns:
    """Words of some texts: hashes and byte ranges, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts and the last one ends."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split texts into runs of whole texts of about ``limit`` bytes; yields (first index, run)."""
    first = 0
    for piece in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if len(piece) == 0:
            continue
        if piece.null_count:
            piece = pc.fill_null(piece, "")
        _, at = bytes_of(piece)
        start = 0
        while start < len(piece):
            stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
            yield first + start, piece.slice(start, stop - start)
            start = stop
        first += len(piece)


def word_runs(texts: pa.Array, table: np.ndarray) -> WordRuns:
    """Find and hash every word of ``texts`` (null: no words); words never span two texts."""
    raw, at = bytes_of(texts)
    data = table[raw]
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return WordRuns(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64), data)
    inside = data != 0
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_FACTORS[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return WordRuns(hashes, starts, ends, np.searchsorted(starts, at), data)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (order counts)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(width))
    for i in range(width):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)
