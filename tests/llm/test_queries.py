"""The registered queries over a small folder of tables, against plain versions of what they promise.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from paytally.llm import byte_pairs, queries

TEXTS = [None, "", " \n ", "PassWord: hunter2hunter2 é token=short AKIA" + "B7" * 8, "x AKIAB7 " + "0a" * 20 + "\nsecret = 'abcdefgh1'", "one # two | three\n\none # two | three\n",
         "a b c a b c a b c " * 9, "the same line here\n" * 30, "plain words " * 40, "中文 字 " * 20, "x" * 5000]
TEXTS += [f"Line {i} of a made up text.\nIt goes on, and on, for {i} words or so.\n" * (1 + i % 5) for i in range(60)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int(i % 3 > 0), 0) for i in range(11, len(TEXTS), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def rows(df):
    found = {r.doc_id: r for r in df.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def test_secret_spans(spark, tables):
    shapes = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
              "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    for i, r in rows(queries.secret_spans(spark, tables)).items():
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, (shape, ok)) in enumerate(shapes.items()) for m in re.finditer(shape, TEXTS[i] or "", re.ASCII) if ok(m))
        held = Counter(s[2] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (held["assign"], held["access"], held["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in spans).encode()).hexdigest()


def test_byte_shards(spark, tables):
    held, slots = Counter(), {}
    for i, r in rows(queries.byte_shards(spark, tables)).items():
        text = (TEXTS[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None) and 0 <= r.shard < 16
        held[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_verdicts(spark, tables):
    for i, r in rows(queries.quality_verdicts(spark, tables)).items():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_byte_pair_ids(spark, tables):
    ranks = byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    for i, r in rows(queries.byte_pair_ids(spark, tables)).items():
        ids = library.encode_ordinary(TEXTS[i] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()
