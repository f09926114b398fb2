"""Each operator against a plain version of its rule, a round trip or its promises, on small invented rows.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paytally.llm import byte_pairs, decontamination, jaccard_join, preferences, quality, queries, secrets, sharding, token_files, toxicity, urls
from paytally.llm.jaccard_join import near_duplicates

rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def edited(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edited" + str(rng.randrange(99))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(200), prose(40)
    rows = [base, base.upper(), None, "", " \n\t ", "one two", "ONE\vtwo", "one two three four five", "\x00 a\x00b c", "é è\xa0ê ß 中文", prose(6000)]
    rows += [edited(base, k % 9) for k in range(60)] + [prose(10) + " " + passage + " " + prose(k) for k in range(30)] + [passage] * 5
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("toxicity", F.lit("taken")).repartition(5)



def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_equal_those_of_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_the_map_of_common_shingles_reaches_the_driver_small():
    hashes = np.arange(1000, dtype=np.uint32) << np.uint32(12)
    table = pa.table({"bucket": pa.array([3], pa.int32()), "hashes": pa.array([hashes.tobytes()]), "counts": pa.array([np.full(1000, 4, np.uint16).tobytes()])})
    assert jaccard_join._count_bucket(table, 20).nbytes < (1 << 19) // 50


def test_benchmark_windows_equal_a_scan_of_all_windows(spark, docs, texts):
    items = [(1, texts[-1]), (2, "short, item!"), (3, None), (4, "..."), (5, texts[0]), (5, "one TWO")]
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        width = min(13, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows[tuple(words[i:i + width])].add(item)
    found = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in found:
        words, hit, held = words_of(texts[row.doc_id]), set(), set()
        for width in set(map(len, windows)):
            for i in range(len(words) - width + 1):
                if own := windows.get(tuple(words[i:i + width])):
                    hit |= set(range(i, i + width))
                    held |= own
        c = row.contamination
        assert (c.n_words, c.n_hit, c["items"]) == (len(words), len(hit), sorted(held))
        assert {i for s in c.spans for i in range(s.start, s.end)} == hit


def test_benchmark_words_beyond_those_of_a_text_are_searched_too():
    item = prose(400)
    vocabulary = np.unique(decontamination.words.word_runs(pa.array([item]), decontamination.words.ALPHANUMERIC).hashes)
    windows = decontamination.Windows(vocabulary, {1: np.arange(1, len(vocabulary) + 1)[:, None]}, {1: [[7]] * len(vocabulary)})
    low = next(w for w in item.split() if decontamination.words.word_runs(pa.array([w]), decontamination.words.ALPHANUMERIC).hashes[0] == vocabulary[0])
    assert decontamination.search_shard(pa.array([f"{low} unknown {low}"]), windows) == [
        {"n_words": 3, "n_hit": 2, "spans": [{"start": 0, "end": 1}, {"start": 2, "end": 3}], "items": [7]}]


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other, third = prose(80), prose(80), prose(80)
    rows = [(3, text), (3, text), (None, text), (5, text + " end"), (4, other), (4, third), (None, prose(80)), (8, ""), (8, ""), (9, ""), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[4], rows[5], rows[6], rows[7], rows[9]], key=str)


def test_known_secrets_are_found_and_masked_and_random_ones_added(spark):
    digest = lambda i: hashlib.sha256(str(i).encode()).digest()
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(alphabet[b % 62] for b in digest(i) + digest(-i - 1)) for i in range(30)]
    rows = ['My PassWord = "hunter2hunter2" and token: short', "é AKIA" + "B7" * 8 + " end", "0a" * 16, None, "", "plain words only"]
    rows += [f"see {k} there" for k in keys] + ["thisisonlyaverylongwordthatnobodywouldeverwrite" + prose(3)] * 20
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    by_id = {r.doc_id: r for r in secrets.masked(found).collect()}
    assert [(s.kind, s.start, s.end) for s in by_id[0].secrets] == [("assign", 3, 29)]
    assert [s.kind for i in (1, 2) for s in by_id[i].secrets] == ["access", "hex"]
    assert by_id[1].text == "é [secret] end" and by_id[3].text is None and by_id[5].text == "plain words only"
    assert sum(len(by_id[i].secrets) for i in range(6, 36)) >= 27
    assert not any(by_id[i].secrets for i in range(36, len(rows)))


def test_byte_pairs_equal_the_library_and_decode_to_the_text(spark, docs, texts):
    ranks = byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    tokenizer = byte_pairs.ByteLevelTokenizer(spark, ranks)
    rows = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids")).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert all(r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.back).decode() == (texts[r.doc_id] or "") for r in rows)
    lists = docs.sparkSession.createDataFrame([(0, None), (1, []), (2, [72, 73]), (3, None), (4, [0] * 9)], "i int, ids array<int>").coalesce(1)
    spelled = {rank: token for token, rank in ranks.items()}
    assert [r.b and bytes(r.b) for r in lists.select("i", tokenizer.decode(F.col("ids")).alias("b")).orderBy("i").collect()] == [
        None, b"", spelled[72] + spelled[73], None, spelled[0] * 9]
    pairs = byte_pairs.BytePairs(ranks)
    for _ in range(2_000):
        piece = bytes(rng.choice(b"aeinrst \xc3\xa9\xff") for _ in range(rng.randint(1, 30)))
        if piece not in ranks:
            assert pairs.encode_piece(piece) == library._core_bpe.encode_single_piece(piece)


def test_texts_are_encoded_once_for_their_ids_and_for_decoding(spark, docs):
    tokenizer = byte_pairs.ByteLevelTokenizer(spark, byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken")))
    both = docs.select(tokenizer.encode(F.col("text")).alias("ids")).select("ids", tokenizer.decode(F.col("ids")).alias("back"))
    assert both._jdf.queryExecution().optimizedPlan().toString().count("encoded(") == 1


def test_token_files_read_back_in_order(docs, texts):
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition:
        text = definition.read()
    library, start = Tokenizer.from_str(text), 0
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_tokens(token_files.write_tokens(docs, text, 2)).collect()}
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_coded_blocks_round_trip_and_damage_shows():
    blocks = [np.array(b) for b in ([0], [65_535] * 4096, list(range(4096)), [rng.choice((1, 2, 3, 40_000)) for _ in range(999)])]
    coded = token_files.encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, token_files.decode_blocks(token_files.split_blocks(b"".join(coded)))))
    damaged = coded[3][:20] + bytes([coded[3][20] ^ 1]) + coded[3][21:]
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_blocks([damaged])


def test_frequent_ids_take_few_bits():
    common = np.arange(30_000, 60_000, 500)
    ids = common[np.random.default_rng(7).integers(len(common), size=100_000)]
    coded = token_files.encode_blocks([ids])
    assert len(coded[0]) < 1.1 * len(ids) and np.array_equal(token_files.decode_blocks(coded)[0], ids)
    with pytest.raises(ValueError, match="65536"):
        token_files.encode_blocks([np.array([65_536])])


def test_texts_in_parts_get_the_ids_of_whole_texts():
    signs = ["a", "Zb", "don't", "é", "ß", "×", "÷", "ė", "中", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\u2003", "\x85", "\u0301", "7", "'s", ",", "\x00", "\x1c", "_", "😀"]
    own = random.Random(7)
    strings = [None, "", *("".join(own.choices(signs, k=own.randint(1, 12))) for _ in range(5_000)), "x <|endoftext|> y", "<|endoftext|>"]
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as definition:
        text = definition.read()
    ranks = byte_pairs.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    whole, plain = Tokenizer.from_str(text), tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    given = pa.array(["cut off", *strings])[1:]
    for encoder, expected in ((token_files._Encoder(text), lambda t: whole.encode(t, add_special_tokens=False).ids),
                              (byte_pairs._Vocabulary(ranks).encoder(), plain.encode_ordinary)):
        assert byte_pairs.packed_lists(encoder.encode(given)).to_pylist() == [expected(t or "") for t in strings]


def test_each_different_part_is_encoded_once():
    seen = []
    encoder = byte_pairs.PartWise(lambda parts: seen.extend(parts) or [b"\1\0\0\0"] * len(parts))
    for _ in range(2):
        (ids, ends), = encoder.encode(pa.array(["to be, or not to be", "", " to be"]))
        assert len(ids) == 9 and ends.tolist() == [7, 7, 9]
    assert sorted(seen) == [b" be", b" not", b" or", b" to", b",", b"to"]


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (1 + F.col("id") % 97).alias("size"), F.when(F.col("id") % 3 > 0, 7).alias("kind"))
    found = sharding.with_slots(sharding.kd_shards(rows, "size", [F.col("kind"), F.col("size")], F.xxhash64("doc_id"), 11), "doc_id").collect()
    held, slots = Counter(), defaultdict(list)
    for r in found:
        held[r.shard] += r["size"]
        slots[r.shard].append((r.doc_id, r.slot))
    assert sorted(held) == list(range(11)) and max(held.values()) < 1.03 * min(held.values())
    assert all([s for _, s in sorted(v)] == list(range(len(v))) for v in slots.values())


def test_preferences_share_one_prompt_and_train_only_answers(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "good")]
    pairs = [(1, turns, turns[:3] + [("assistant", "bad")]), (2, turns, turns), (3, turns[:1], None), (4, [], turns[:2])]
    kind = preferences.TURN
    rows = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"id long, chosen {kind}, rejected {kind}")).collect()}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"
    spans = [rows[1].chosen_completion[s.start:s.end] for s in rows[1].chosen_trained]
    assert spans == ["good<|end|>"] and rows[1].rejected_completion == "<|assistant|>\nbad<|end|>\n"
    assert (rows[2].chosen_completion, rows[2].rejected_completion) == ("", "") and rows[3].prompt == ""
    assert [rows[4].rejected_completion[s.start:s.end] for s in rows[4].rejected_trained] == ["hello<|end|>"]


def test_urls_follow_the_longest_rule_and_else_the_words(spark):
    given = ["HTTP://A.Example.ORG/es/1?x", "https://example.org/en/12", "https://x.org", "no url", None, "http://b.com/de/", "http://notorg/",
             "http://cheappills.net/en/3", "http://quietgarden.net/en/4"] + ["http://cheap-pills.net/en/1", "http://quiet-garden.net/en/2"] * 9
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, urls.fit(pages)).orderBy("page_id").collect()]
    assert rows[:7] == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                        ("x.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.com", "/de/", "com/de/", "block"),
                        ("notorg", "/", None, "allow")]
    assert [r[3] for r in rows[7:9]] == ["block", "allow"]


def test_urls_are_judged_by_rare_hosts_and_deep_paths_but_not_by_unseen_words(spark):
    letters = lambda i: "".join("bcdfghjklm"[int(c)] for c in f"{i:05}")
    given = [f"http://{letters(i)}.net/shop/{'casinos' if i % 20 == 0 else 'gardens'}/{letters(i)}" for i in range(21_000)]
    given = [g.replace("http://", "http://poker-") if "casinos" in g else g for g in given]
    model = urls.fit(spark.createDataFrame([(g,) for g in given], "url string"))
    asked = ["http://xyz.net/shop/casinos/casinos", "http://xyz.net/shop/gardens", "http://qqq.vvv/www/zzz/yyy/xxy/qqx", given[20_999]]
    rows = urls.judge(spark.createDataFrame(list(enumerate(asked)), "page_id long, url string"), model, []).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block", "allow", "allow", "allow"]


def test_toxicity_and_line_labels_hold_on_unseen_texts(spark):
    insult = lambda bad: prose(60) + (" grumpbag zonkhead " if bad else " ") + prose(20)
    lines = lambda bad: "\n".join(prose(12).upper() + "!!" if bad else prose(12) + "." for _ in range(8))
    for make, label, judged in ((insult, "toxic", lambda d, l: toxicity.score(d, toxicity.fit(d, l)).select("doc_id", (F.col("toxicity.predicted") == 1).alias("bad"))),
                                (lines, "quality", lambda d, l: quality.judge(d, quality.fit(d, l)).select("doc_id", (~F.col("quality.kept")).alias("bad")))):
        rows = [(i, make(i % 3 == 0)) for i in range(600)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        marks = spark.createDataFrame([(i, int((i % 3 == 0) == (label == "toxic"))) for i in range(400)], f"doc_id long, {label} int")
        found = judged(docs, marks).where("doc_id >= 400").collect()
        assert sum(r.bad == (r.doc_id % 3 == 0) for r in found) >= 195


def test_boilerplate_at_the_foot_of_long_texts_is_learned(spark):
    good = lambda n: [prose(12) + "." for _ in range(n)]
    rows = [(i, "\n".join(good(120) + (["### " + prose(4).upper() + "!!" for _ in range(150)] if i % 2 else good(30)))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality")))
    clean, mixed = quality.read_lines(pa.array([rows[0][1], rows[1][1]]))
    assert field.decode(clean.features).mean() > 0.9 and field.decode(mixed.features[120:]).mean() < 0.1


def test_toxicity_searches_every_text_by_all_of_its_words(spark):
    rows = [(i, prose(40)) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, ""), (41, None)], "doc_id long, text string")
    index = toxicity.fit(docs, spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(42)], "doc_id long, toxic int"))
    found = {r.doc_id: r.toxicity for r in toxicity.score(docs, index).collect()}
    assert len(index.examples.value.ids) == 42 and not found[40].evidence and not found[41].evidence
    assert all(found[i].evidence[0].example_id == i and found[i].evidence[0].similarity == pytest.approx(1, abs=1e-5) for i in range(40))
    sets = [Counter(lowered(t).split()) for _, t in rows]
    holders = Counter(w for s in sets for w in s)
    vectors = [{w: (1 + np.log(n)) * np.log(43 / holders[w]) for w, n in s.items()} for s in sets]
    size = [sum(x * x for x in v.values()) ** 0.5 for v in vectors]
    near = sorted(sum(x * vectors[j].get(w, 0) for w, x in vectors[3].items()) / size[3] / size[j] for j in range(40))[::-1]
    assert [e.similarity for e in found[3].evidence] == pytest.approx(near[:5], abs=0.01)


def test_nearest_examples_are_exact_though_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    monkeypatch.setattr(toxicity, "NEIGHBOURS", 5)
    topics = [[w + str(t) for w in VOCABULARY[:60]] for t in range(12)]
    rows = [(i, " ".join(rng.choices(topics[i % 12], k=30) + rng.choices(VOCABULARY[:9], k=5))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic")), limit=500).examples.value
    assert len(index.ids) == 500
    texts = dict(rows)
    held = np.zeros((500, len(index.terms)))
    for row, (terms, weights) in zip(held, index.vectors(pa.array([texts[i] for i in index.ids.tolist()]))):
        row[terms] = weights
    asked = list(index.vectors(pa.array([text for _, text in rows[:100]])))
    opened = 0
    for (terms, weights), (_, places, near), scores in zip(asked, index.votes(asked), np.vstack([index._scores(asked[i:i + 1], None)[0] for i in range(100)])):
        exact = held[:, terms] @ weights
        assert near == pytest.approx(np.sort(exact)[::-1][:5], abs=1e-5) and exact[places] == pytest.approx(near, abs=1e-5)
        opened += np.count_nonzero(scores) / np.count_nonzero(exact)
    assert opened < 80


def test_every_stage_takes_odd_and_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_stages_take_columns_with_the_names_that_they_add(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumns({c: F.lit("own") for c in ("toxicity", "contamination", "secrets")})
    for name, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[2:4]:
        kept = stage(spark, docs.limit(300), folder)
        assert kept.columns == docs.columns and kept.where("secrets = 'own'").count() > 200, name
