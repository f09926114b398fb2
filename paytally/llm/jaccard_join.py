"""Documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

An exact join on grouped prefixes. All shingles share one global order: rarest first by
powers of two of their document counts, then by hash. Two sets that are similar enough must share a shingle
among the first ``n - ceil(0.75 n) + 1`` of each (their prefixes). Documents are
collapsed twice before candidates are sought: equal sets become one, then sets with
identical prefix and size become one group. Candidate pairs are sought between groups,
expanded to their members and verified on whole sets. Shingles that no other document
has bound what two sets can share, which rules most sets out before any pair is formed.

Links are only needed as far as they decide who is reachable from whom. So a first
round compares the holders of a shingle with one pivot, the one with the fewest shingles
of its own; the second compares all holders
that are still in different components. No link between different components is lost,
and a group of thousands of near copies costs thousands of comparisons, not millions.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm import words
from paytally.llm.components import connected_components
from paytally.llm.storage import keep

SHINGLE_WORDS = 5
#: The map of how common shingles are has 2^26 cells of four bits. It only steers order and
#: pruning: shingles that meet in one cell cost time, not links. For a corpus with more
#: repeated shingles than that, ask for a larger map.
MAP_BITS = 26
#: Size of the short parity sketch that is compared while pairs are formed. It can rule out pairs
#: of sets of up to about 3,500 shingles; longer ones are left to the sketch that grows with the set.
PARITY_LONGS = 32
_BUFFERED = 1 << 20

_DESCRIBED = ("doc_id long, n_shingles long, set_key binary, prefix_key binary, "
              "tokens array<long>, places array<int>, sketch binary, shared long, parity array<long>")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", map_bits: int = MAP_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space and compared with A-Z lower-cased. A text of
    fewer than five words is one shingle; a null text or one without words has none and is
    linked with nothing. ``component_id`` is the smallest id reachable over links, the
    document's own id included. Repeated rows give repeated results. Rows that repeat an
    id with another text pool their links; a row with a null id is a component of its own
    with a null ``component_id``. Other columns are ignored.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(_shingle_levels(docs, map_bits))
    described = keep(docs.mapInArrow(lambda batches: _describe(batches, levels.value), _DESCRIBED), "described")
    levels.destroy()  # nothing reads the map again, and it is large for the driver
    linkable = described.where("n_shingles > 0 and doc_id is not null")
    detail = F.min(F.struct("doc_id", "n_shingles", "prefix_key", "tokens", "places", "sketch", "shared", "parity"))
    sets = keep(linkable.groupBy("set_key").agg(detail.alias("s")).select("set_key", "s.*")
                .withColumnRenamed("doc_id", "node").withColumnRenamed("n_shingles", "n"), "sets")
    similar = sets.where("4 * shared >= 3 * n")
    groups = keep(similar.groupBy("prefix_key").agg(F.min(F.struct("node", "n", "tokens", "places")).alias("g"), F.max("shared").alias("shared"))
                  .select("prefix_key", F.col("g.node").alias("lead"), "g.n", "g.tokens", "g.places", "shared"), "groups")
    members = keep(similar.select("prefix_key", "node", "shared", "parity").join(groups.select("prefix_key", "lead"), "prefix_key")
                   .select("node", "lead", "shared", "parity"), "members")

    first = _pivot_pairs(groups).union(members.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")))
    tried = keep(first.distinct(), "pairs")
    links = keep(_verified(tried, sets, docs), "verified")
    found = connected_components(links)
    rest = keep(_open_pairs(groups, members, found).join(tried, ["a", "b"], "left_anti"), "pairs")
    more = keep(_verified(rest, sets, docs), "verified")
    found = connected_components(links.union(more))

    labels = keep(sets.join(found, "node", "left")
                  .select("set_key", F.coalesce("component", "node").alias("component_id")), "labels")
    return (described.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, run in words.chunks(texts):
        found = words.word_runs(run, words.SPACED_LOWER)
        shingles = words.window_hashes(found.hashes, SHINGLE_WORDS)
        for a, b in zip(found.offsets[:-1], found.offsets[1:]):
            if b - a < SHINGLE_WORDS:
                yield words.window_hashes(found.hashes[a:b], b - a) if b > a else shingles[:0]
                continue
            own = np.sort(shingles[a:b - SHINGLE_WORDS + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]


def _shingle_levels(docs: DataFrame, map_bits: int) -> np.ndarray:
    """For each cell of hashes, the binary logarithm of how many documents hold its commonest shingle.

    All documents count. Hashes travel as packed arrays, counted within each task first and
    dealt by their leading bits to many even buckets. Slices of the map are compressed, since
    a small corpus fills few cells and yet all slices meet on the driver.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(4, (8 * partitions).bit_length()))
    slices = (docs.select("text").mapInArrow(lambda batches: _packed_hashes(batches, bits), "bucket int, hashes binary, counts binary")
              .groupBy("bucket").applyInArrow(lambda t: _count_bucket(t, map_bits - bits), "bucket int, levels binary").toArrow())
    levels = np.zeros((1 << bits, 1 << (map_bits - bits - 1)), np.uint8)
    for bucket, part in zip(*slices.columns):
        levels[bucket.as_py()] = np.frombuffer(zlib.decompress(part.as_buffer()), np.uint8)
    return levels.ravel()


def _packed_hashes(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        values = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        counts = np.minimum(np.diff(np.append(first, len(values))), 65_535).astype(np.uint16)
        values = values[first]
        edges = np.searchsorted(values >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        short = ((values >> np.uint64(32 - bits)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        used = np.flatnonzero(np.diff(edges))
        parts = [pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary()) for x in (short, counts)]
        return pa.record_batch([pa.array(used, pa.int32()), *parts], names=["bucket", "hashes", "counts"])

    for batch in batches:
        for own in shingle_sets(batch.column(0)):
            held.append(own)
            size += len(own)
            if size >= _BUFFERED:
                yield packed()
                held, size = [], 0
    if size:
        yield packed()


def _count_bucket(table: pa.Table, slice_bits: int) -> pa.Table:
    values, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
                      for name, kind in (("hashes", np.uint32), ("counts", np.uint16)))
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    level = np.minimum(np.log2(np.add.reduceat(counts[order].astype(np.int64), first)), 15).astype(np.uint8)
    cell = values[first] >> np.uint32(32 - slice_bits)
    start = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    levels = np.zeros(1 << slice_bits, np.uint8)
    levels[cell[start]] = np.maximum.reduceat(level, start)
    packed = levels[::2] | levels[1::2] << 4
    return pa.table({"bucket": table.column("bucket")[:1].cast(pa.int32()), "levels": pa.array([zlib.compress(packed, 1)], pa.binary())})


def _level(levels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (2 * len(levels) - 1).bit_length())
    return levels[at >> np.uint64(1)] >> ((at & np.uint64(1)) << np.uint64(2)).astype(np.uint8) & 15


def _describe(batches: Iterator[pa.RecordBatch], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, keys, prefix shingles that another document may share, and a parity sketch of each set."""
    key = lambda values: hashlib.blake2b(values.tobytes(), digest_size=16).digest()
    for batch in batches:
        rows = [[] for _ in range(8)]
        for own in shingle_sets(batch.column(1)):
            n = len(own)
            level = _level(levels, own)
            order = np.argsort(level, kind="stable")[:n - (3 * n + 3) // 4 + 1]
            prefix, places = own[order], np.flatnonzero(level[order])
            for column, value in zip(rows, (n, key(own), key(np.append(prefix, np.uint64(n))), prefix[places].view(np.int64),
                                            places.astype(np.int32), _sketch(own), np.count_nonzero(level),
                                            np.frombuffer(_sketch(own, 64 * PARITY_LONGS), np.int64))):
                column.append(value)
        yield pa.record_batch([batch.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary()),
                               pa.array(rows[3], pa.list_(pa.int64())), pa.array(rows[4], pa.list_(pa.int32())), pa.array(rows[5], pa.binary()),
                               pa.array(rows[6], pa.int64()), pa.array(rows[7], pa.list_(pa.int64()))],
                              names=["doc_id", "n_shingles", "set_key", "prefix_key", "tokens", "places", "sketch", "shared", "parity"])


def _sketch(own: np.ndarray, cells: int = 0) -> bytes:
    """Parity of the number of elements per hash cell; by default at least four cells an element."""
    cells = cells or max(64, 1 << (4 * len(own)).bit_length())
    return np.packbits(np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1).tobytes()


def _may_link(a: bytes, b: bytes, total: int) -> bool:
    """False if the sketches prove that the sets differ in more than a seventh of their summed sizes."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) > len(y):
        x, y = y, x
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return 7 * int(np.bitwise_count(x ^ y).sum()) <= total


def _postings(groups: DataFrame) -> DataFrame:
    return groups.select("lead", "n", "shared", F.explode(F.arrays_zip("tokens", "places")).alias("t")) \
        .select("lead", "n", "shared", F.col("t.tokens").alias("token"), F.col("t.places").alias("place"))


def _pivot_pairs(groups: DataFrame) -> DataFrame:
    """Each group with the least edited one that shares a prefix shingle, if their sizes allow a link."""
    postings = _postings(groups).drop("place")
    pivots = keep(postings.groupBy("token").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "n", "lead")).alias("p"), F.count("*").alias("holders"))
                  .where("holders > 1").select("token", F.col("p.n").alias("pivot_n"), (F.col("p.n") - F.col("p.own")).alias("pivot_shared"),
                                               F.col("p.lead").alias("pivot")), "pivots")
    return (postings.join(pivots, "token").where("lead <> pivot and 7 * least(shared, pivot_shared) >= 3 * (n + pivot_n)")
            .select(F.least("lead", "pivot").alias("a"), F.greatest("lead", "pivot").alias("b")).distinct())


def _open_pairs(groups: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs of sets in different components that share a prefix shingle, as far as sizes, places and own shingles allow a link."""
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = labelled.groupBy("lead").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    postings = _postings(groups).drop("shared")
    unsettled = keep(postings.join(spread, "lead").groupBy("token").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                     .where("low < high").select("token"), "unsettled")
    holders = keep(postings.join(unsettled, "token").join(labelled, "lead").select("token", "n", "shared", "place", "node", "component", "parity"), "holders")
    x, y = holders.alias("x"), holders.alias("y")
    # All that two sets share comes from their first shared shingle on, so that one leaves enough of both if they are linked.
    rest = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
    # Each cell of unequal parity stands for an element that only one of the sets has.
    differ = sum(F.bit_count(F.get("x.parity", F.lit(i)).bitwiseXOR(F.get("y.parity", F.lit(i)))) for i in range(PARITY_LONGS))
    possible = ((F.col("x.token") == F.col("y.token")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
                & (7 * F.least("x.shared", "y.shared", rest) >= 3 * (F.col("x.n") + F.col("y.n")))
                & (7 * differ <= F.col("x.n") + F.col("y.n")))
    return x.join(y, possible).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets reach the similarity: first by sketch, then by counting common shingles."""
    def attach(to: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("b", "a"):
            to = to.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return to

    sketched = attach(pairs, sets, "n", "sketch").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
    likely = keep(sketched.mapInArrow(_likely, "a long, b long"), "likely")
    needed = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = keep(_sets_of(docs, needed), "shingles")
    return attach(likely, full, "shingles").select("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar, "a long, b long")


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = [_may_link(x.as_buffer(), y.as_buffer(), m.as_py() + n.as_py()) for m, n, x, y in zip(*batch.columns[2:])]
        yield batch.select(["a", "b"]).filter(pa.array(keeps, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = []
        for x, y in zip(*batch.columns[2:]):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((x, y)))
            common = int((both[1:] == both[:-1]).sum())
            keeps.append(100 * common >= 75 * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keeps, pa.bool_()))


_FILTER_BITS = 1 << 24


def _sets_of(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """Whole shingle sets of the ``needed`` documents.

    A fixed-size bit map of their hashed ids keeps most other texts from being read into
    a set; the join then makes the selection exact.
    """
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(_FILTER_BITS))
    marks = (needed.select(cell("node").alias("cell")).groupBy(F.expr("cell div 64").cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(pmod(cell, 64) as int)))").alias("mask")).toPandas())
    held = np.zeros(_FILTER_BITS // 64, np.int64)
    held[marks["word"].to_numpy()] = marks["mask"].to_numpy()
    held = docs.sparkSession.sparkContext.broadcast(held)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((held.value[cells >> 6] >> (cells & 63)) & 1 == 1))
            if batch.num_rows:
                yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in shingle_sets(batch.column(1))], pa.binary())],
                                      names=["node", "shingles"])

    built = docs.where("doc_id is not null").select("doc_id", "text", cell("doc_id").alias("cell")) \
        .mapInArrow(build, "node long, shingles binary")
    return built.join(needed, "node", "left_semi")
