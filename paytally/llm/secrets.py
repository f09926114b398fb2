"""Secrets in texts: known shapes, and other strings that a battery of tests finds random.

Known shapes are assignments to password-like names, cloud access keys and long
hexadecimal runs. Every other long run of key characters is a candidate. Its encoding is
inferred, and three tests ask whether it may be uniformly random: chi-squared over the
alphabet, runs above and below the alphabet's middle, and serial correlation. For one
that passes, the chance that ordinary text of that length looks as even is its p-value:
short strings tell little and get large ones. The Benjamini-Hochberg rule over all
candidates of the corpus then bounds the share of false finds.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.storage import free_name, keep

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "random")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of encodings, smallest first, each with the chance that two characters of
#: ordinary text in it are equal (digits of ordinary numbers are as even as random ones).
ENCODINGS = [
    (_DIGITS, 0.1), (_DIGITS + "abcdef", 0.1), (_DIGITS + "ABCDEF", 0.1), (_LOWER, 0.066), (_UPPER, 0.066),
    (_UPPER + "234567", 0.066), (_DIGITS + _LOWER, 0.062), (_DIGITS + _UPPER, 0.062), (_UPPER + _LOWER, 0.06),
    (_UPPER + _LOWER + _DIGITS, 0.055), (_UPPER + _LOWER + _DIGITS + "+/", 0.055), (_UPPER + _LOWER + _DIGITS + "-_", 0.055),
]
_ALPHABETS = [(frozenset(letters), np.array([letters.find(chr(c)) for c in range(128)]), len(letters), same) for letters, same in ENCODINGS]
#: Chance at which each of the three tests rejects a truly random string.
REJECT = 0.003
FALSE_SHARE = 0.01
#: p-values are rounded up to hundredths of a decade, and to 10^-60, so that they can be counted.
_STEPS, _MOST = 100, 6_000

_FOUND = "base array<struct<kind: int, start: int, end: int>>, candidates array<struct<start: int, end: int, strength: int>>"
_FOUND_TYPE = pa.struct([("base", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
                         ("candidates", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("strength", pa.int32())])))])


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def ordinary_chance(run: str) -> float:
    """Chance that ordinary text of this length is as even as ``run``; 1 if ``run`` is not random."""
    run = run.rstrip("=")
    used = frozenset(run)
    found = next((x for x in _ALPHABETS if used <= x[0]), None)
    if found is None:  # both spellings of base64 mixed: a path or a name
        return 1.0
    _, codes, size, same = found
    at, n = codes[np.frombuffer(run.encode(), np.uint8)], len(run)
    counts = np.bincount(at, minlength=size)
    uneven = float((counts ** 2).sum() * size / n - n)
    sd = math.sqrt(2 * (size - 1) * (1 - 1 / n))
    if _tail((uneven - (size - 1)) / sd) < REJECT:
        return 1.0
    high = at >= size / 2
    ups = int(high.sum())
    if ups in (0, n):
        return 1.0
    mean = 2 * ups * (n - ups) / n + 1
    runs = 1 + int((high[1:] != high[:-1]).sum())
    if 2 * _tail(abs(runs - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))) < REJECT:
        return 1.0
    centred = at - at.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-9))
    if 2 * _tail(abs(serial + 1 / n) * math.sqrt(n)) < REJECT:
        return 1.0
    excess = (n - 1) * (size * same - 1)
    return _tail((size - 1 + excess - uneven) / math.sqrt(sd ** 2 + 4 * max(excess, 0)))


def scan(text: str | None) -> dict:
    """Known secrets of one text, and its random-looking runs with the strength of their evidence."""
    text = text or ""
    base = [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    base += [(kind, m.start(), m.end()) for kind, shape in ((1, ACCESS), (2, HEX)) for m in shape.finditer(text)]
    base.sort(key=lambda s: (s[1], s[0]))
    candidates = []
    for m in CANDIDATE.finditer(text):
        if not any(start < m.end() and m.start() < end for _, start, end in base):
            chance = ordinary_chance(m[0])
            candidates.append({"start": m.start(), "end": m.end(), "strength": min(_MOST, int(-_STEPS * math.log10(max(chance, 1e-70))))})
    return {"base": [{"kind": k, "start": a, "end": b} for k, a, b in base], "candidates": candidates}


def _scanned(texts: pa.Array) -> pa.Array:
    return pa.array([scan(t.as_py()) for t in texts], _FOUND_TYPE)


def find_secrets(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end), by start and then kind.

    Offsets count code points, ends are exclusive. Null and empty texts have no secrets.
    Known shapes are always reported; random runs that overlap none are added where the
    false-discovery rule, over all rows of ``documents``, accepts them. ``keep_text=False``
    drops the text. A column already called ``secrets`` stays; the new one gets ``_`` appended.
    """
    found, name = free_name(documents, "_found"), free_name(documents, "secrets")
    scanned = documents.withColumn(found, F.arrow_udf(_scanned, _FOUND)(F.col(text)))
    scanned = keep(scanned if keep_text else scanned.drop(text), "scanned")
    least = _least_strength(scanned.select(F.explode(f"{found}.candidates").alias("c")).groupBy("c.strength").count().collect())
    added = F.transform(F.filter(f"{found}.candidates", lambda c: c["strength"] >= least),
                        lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    known = F.transform(f"{found}.base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(known, added)), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.withColumn(name, spans).drop(found)


def _least_strength(counts: list) -> int:
    """Benjamini-Hochberg over counted p-values: the weakest evidence that is accepted."""
    total, so_far, least = sum(r["count"] for r in counts), 0, _MOST + 1
    for r in sorted(counts, key=lambda r: -r["strength"]):
        so_far += r["count"]
        if 10 ** (-r["strength"] / _STEPS) <= FALSE_SHARE * so_far / total:
            least = r["strength"]
    return least


def masked(documents: DataFrame, secrets: str = "secrets", text: str = "text") -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; texts without secrets stay as they are."""
    @F.arrow_udf("string")
    def hide(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), spans.to_pylist()):
            at, parts = 0, []
            for s in own or ():
                if s["end"] > at:
                    parts += [value[at:s["start"]], "[secret]"] if s["start"] >= at else []
                    at = s["end"]
            out.append("".join(parts) + value[at:] if parts else value)
        return pa.array(out, pa.string())

    return documents.withColumn(text, F.when(F.size(secrets) > 0, hide(F.col(text), F.col(secrets))).otherwise(F.col(text)))
