"""Exact Jaccard join of documents on word shingles, by partitioning the universe of hashes.

Two sets with a Jaccard index of 0.75 differ in at most a seventh of their summed sizes. So if the
range of hashes is cut into more segments than that, the sets agree on a whole segment. Cuts depend
on a size band, and a set is indexed under its own band and the next one where a larger partner may
lie there. There are more segments than needed: a set may do without as many as there are to spare.
That pays for leaving out costly segments, namely empty ones and those that many sets share. Where a
set has none of those, the spare ones must agree too, which rules out most pairs that share a passage only.

Sets whose shared segments exceed what they can spare are indexed again in segments of one shingle
each, of which the rarest quarter suffices. Only large families of near copies share even those with
many sets. They are joined through representatives of each shared shingle, and then through the
pairs that are still unconnected. All links are verified on the whole sets. Equal sets are one vertex
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.decontamination import small
from stockroom.llm.texts import SMALL_SLICE_BYTES, U64, as_long, find_words, hash_words, mix, text_slices
from stockroom.session import cut_lineage, work_folder

#: Words of a shingle.
WORDS = 5
#: Sets that share a segment beyond which it counts as costly.
COSTLY = 40
#: With how many representatives of its costly segments each set is compared first.
PARTNERS = 12
#: Parts of the hash range in a sketch, at least; larger sets have more, with ``PER_PART`` members or up to twice as many in each.
PARTS = 128
PER_PART = 4
#: Signatures that one task sorts, about.
TASK_SIGNATURES = 1_500_000
#: Signatures that are dealt into buckets at once, about, and sets that they may come from.
BLOCK_SIGNATURES, BLOCK_SETS = 1 << 20, 1 << 16
#: Columns of :func:`match_bucket`.
MATCHES = "a long, b long, spare int, shared int"

_FACTORS = mix(np.arange(11, 11 + WORDS, dtype=U64)) | U64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one of all its words; one without words has none.
    """
    for _, _, data, offsets in text_slices(column, SMALL_SLICE_BYTES):
        starts, stops, rows = find_words(data, offsets)
        words = hash_words(data, starts, stops)
        runs = np.zeros(max(0, len(words) - WORDS + 1), U64)
        for k in range(WORDS):
            runs += words[k : k + len(runs)] * _FACTORS[k]
        runs = mix(runs)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            else:
                yield mix((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + U64(b - a)) if b > a else runs[:0]


def set_key(hashes: np.ndarray) -> int:
    """One hash of a whole set, never 0 for a set with members."""
    return int(mix((mix(hashes + U64(1)).sum(keepdims=True)) + U64(len(hashes)))[0]) | 1 if len(hashes) else 0


@lru_cache(maxsize=1)
def bands() -> tuple[np.ndarray, list[int]]:
    """Lower ends of the size bands, and the number of segments of each."""
    low = [1]
    while low[-1] < 1 << 40:
        low.append(max(low[-1] + 1, low[-1] * 8 // 5))
    needed = [2 * (high - 1) // 7 + 1 for high in low[1:]]
    return np.array(low), [n + -(-n // 5) + 1 for n in needed]


@lru_cache(maxsize=64)
def borders(segments: int) -> np.ndarray:
    """First hash of each segment after the first."""
    return np.array([(i << 64) // segments for i in range(1, segments)], U64)


def signatures(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Hashes of the set's segments in all its bands, and how many of them it can spare.

    Sets of up to two members link with equal ones only and have none. Empty segments are left
    out unless the set needs them.
    """
    size = len(hashes)
    low, segments = bands()
    out, spares = [], []
    band = int(np.searchsorted(low, size, "right")) - 1
    while size > 2 and low[band] <= size * 4 // 3:
        partner = min(int(low[band + 1]) - 1, size * 4 // 3)
        needed = (size + partner) // 7 + 1
        count = segments[band]
        cuts = np.concatenate([[0], np.searchsorted(hashes, borders(count)), [size]])
        sums = np.concatenate([[U64(0)], np.cumsum(mix(hashes + U64(band)))])
        each = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(count, dtype=U64) * _FACTORS[0] + U64(band))
        filled = cuts[1:] > cuts[:-1]
        if filled.sum() >= needed:
            each = each[filled]
        out.append(each)
        spares.append(len(each) - needed)
        band += 1
    return (np.concatenate(out) if out else hashes[:0]), min(spares, default=0)


def sketch(hashes: np.ndarray) -> bytes:
    """How many members lie in each part of the hash range, 255 at most.

    The number of parts is a power of two that grows with the set: with many members in each part,
    unrelated sets would look alike.
    """
    bits = max(PARTS, -(-len(hashes) // PER_PART)).bit_length() - 1
    counts = np.bincount((hashes >> U64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def sketch_differences(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """Summed differences of pairs of sketches; the finer one is added up to the other's parts."""
    out = np.zeros(len(x), np.int64)
    sizes = np.array([(len(a), len(b)) for a, b in zip(x, y, strict=True)])
    for pair in np.unique(sizes, axis=0):
        rows = np.flatnonzero((sizes == pair).all(axis=1))
        counts = [np.frombuffer(b"".join([side[i] for i in rows]), np.uint8).reshape(len(rows), pair.min(), -1).sum(axis=2, dtype=np.int32) for side in (x, y)]
        out[rows] = np.abs(np.minimum(counts[0], 255) - np.minimum(counts[1], 255)).sum(axis=1, dtype=np.int64)
    return out


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, n_shingles, the set's key (0 for an empty set) and its sketch, for every document.

    The sketch counts the members in equal parts of the hash range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_key(s), sketch(s)) for s in shingle_sets(batch.column("text"))]
            sizes, keys = np.array([x[:2] for x in found], U64).reshape(-1, 2).T
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), batch.column("text_key"), pa.array(sizes.astype(np.int64)), as_long(keys.copy()), pa.array([x[2] for x in found], pa.binary())], names=["doc_id", "text_key", "n_shingles", "key", "sketch"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(run, "doc_id long, text_key long, n_shingles long, key long, sketch binary")


def signature_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """All signatures, dealt into buckets and packed: per bucket and block of sets four bytes of each
    signature, and for each set its key, its spare number and how many of the signatures are its own.

    A bucket has few enough signatures for four bytes to tell nearly all apart; pairs that meet by
    chance fail later. Spare numbers end at 65,535, since a smaller one only means more work.
    """

    def block(signs: list[np.ndarray], keys: list[int], spares: list[int]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(s) for s in signs])
        sign = np.concatenate(signs)
        bucket = (sign % U64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        short = (sign >> U64(32))[order].astype(np.uint32)
        owner, bucket = owner[order], bucket[order]
        ends = np.flatnonzero(np.diff(bucket, append=-1)) + 1
        heads = np.array(keys, U64), np.minimum(spares, 65_535).astype(np.uint16)
        rows = []
        for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
            sets, own = np.unique(owner[a:b], return_counts=True)
            rows.append((int(bucket[a]), short[a:b].tobytes(), own.astype(np.uint32).tobytes(), heads[0][sets].tobytes(), heads[1][sets].tobytes()))
        kinds = (pa.int32(), *[pa.binary()] * 4)
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["bucket", "signs", "counts", "keys", "spares"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        signs, keys, spares, held = [], [], [], 0
        for batch in batches:
            for hashes in shingle_sets(batch.column("text")):
                key = set_key(hashes)
                if len(hashes) <= 2 or key in done:
                    continue
                done.add(key)
                sign, spare = signatures(hashes)
                signs.append(sign)
                keys.append(key)
                spares.append(spare)
                held += len(sign)
                if held >= BLOCK_SIGNATURES or len(keys) == BLOCK_SETS:
                    yield block(signs, keys, spares)
                    signs, keys, spares, held = [], [], [], 0
        if keys:
            yield block(signs, keys, spares)

    return docs.select("text").mapInArrow(run, "bucket int, signs binary, counts binary, keys binary, spares binary")


def match_bucket(table: pa.Table) -> pa.Table:
    """Sets with a signature in common: all pairs with how many they share and the larger spare number,
    or for costly segments (segment, set, spare, 0)."""
    signs, keys, spares = [], [], []
    for sign, own, key, spare in zip(*(table.column(c).to_pylist() for c in ("signs", "counts", "keys", "spares")), strict=True):
        own = np.frombuffer(own, np.uint32)
        signs.append(np.frombuffer(sign, np.uint32))
        keys.append(np.repeat(np.frombuffer(key, np.int64), own))
        spares.append(np.repeat(np.frombuffer(spare, np.uint16), own))
    sign, key, spare = np.concatenate(signs), np.concatenate(keys), np.concatenate(spares)
    del signs, keys, spares
    order = np.argsort(sign)
    sign = sign[order]
    shared = np.zeros(len(sign), bool)
    same = sign[1:] == sign[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    sign, order = sign[shared], order[shared]
    key, spare = key[order], spare[order]
    # A set may come from several tasks.
    order = np.lexsort((key, sign))
    sign, key, spare = sign[order], key[order], spare[order]
    first = np.ones(len(sign), bool)
    first[1:] = (sign[1:] != sign[:-1]) | (key[1:] != key[:-1])
    sign, key, spare = sign[first], key[first], spare[first]
    start = np.flatnonzero(np.diff(sign, prepend=sign[:1] + np.uint32(1))) if len(sign) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(sign)))
    member = np.repeat(size, size)
    pairs = [np.zeros((0, 4), np.int64)]
    for step in range(1, COSTLY):
        left = np.flatnonzero((member <= COSTLY) & (np.arange(len(sign)) + step < np.repeat(start + size, size)))
        if not len(left):
            break
        both = np.maximum(spare[left], spare[left + step])
        pairs.append(counted_pairs(np.column_stack([key[left], key[left + step], both, np.ones(len(left), np.int64)])))
    pair = counted_pairs(np.concatenate(pairs))
    costly = member > COSTLY
    bucket = U64(table.column("bucket")[0].as_py())
    segment = mix(sign[costly].astype(U64) * U64(1 << 20) + bucket).view(np.int64)
    rest = np.column_stack([segment, key[costly], spare[costly], np.zeros(len(segment), np.int64)])
    a, b, spare, shared = np.concatenate([pair, rest]).T
    return pa.table({"a": a, "b": b, "spare": spare.astype(np.int32), "shared": shared.astype(np.int32)})


def counted_pairs(pairs: np.ndarray) -> np.ndarray:
    """Distinct pairs, from rows of two keys, a spare number that the keys determine, and a count to be added up."""
    if not len(pairs):
        return pairs
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    first = np.flatnonzero(np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)))
    return np.column_stack([pairs[first, :3], np.add.reduceat(pairs[:, 3], first)])


def settled(df: DataFrame) -> DataFrame:
    """The table written to the shared work folder and read again.

    Unlike a checkpoint, the copy carries no constraints, which would pile up over many rounds.
    """
    spark = df.sparkSession
    path = work_folder(spark, "links")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for all nodes of the undirected edges (a, b); equal roots mean connected.

    Each round renames every node to the smallest of itself and its neighbours and drops the edges
    that have become loops, until none is left.
    """
    left, roots = edges.select("a", "b"), None
    while True:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names = settled(both.groupBy(F.col("a").alias("old")).agg(F.least(F.col("a"), F.min("b")).alias("new")))
        if roots is None:
            roots = names.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            roots = roots.join(names, roots["root"] == names["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
        left = left.join(names.withColumnsRenamed({"old": "a", "new": "x"}), "a").join(names.withColumnsRenamed({"old": "b", "new": "y"}), "b")
        left = settled(left.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if left.isEmpty():
            return settled(roots)


def load_sets(docs: DataFrame, described: DataFrame, keys: DataFrame) -> DataFrame:
    """The whole shingle set of one document for each key, as (key, members, sketch).

    Where rows repeat a doc_id, keys may repeat and others may join them, which does no harm. Sets that
    only documents without an id have are found by their texts.
    """
    chosen = described.join(keys, "key", "left_semi").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
    chosen = cut_lineage(chosen)
    ids = small(chosen.select("doc_id").where("doc_id is not null").distinct())
    nameless = small(chosen.where("doc_id is null").select("text_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                sets = list(shingle_sets(batch.column("text").slice(first, 500)))
                members = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), as_long(np.concatenate(sets)))
                yield pa.record_batch([as_long(np.array([set_key(s) for s in sets], U64)), members, pa.array([sketch(s) for s in sets], pa.binary())], names=["key", "members", "sketch"])

    texts = docs.join(ids, "doc_id", "left_semi").select("text")
    if not nameless.isEmpty():
        unnamed = docs.where("doc_id is null").select("text", F.xxhash64("text").alias("text_key"))
        texts = texts.unionByName(unnamed.join(nameless, "text_key", "left_semi").select("text").distinct())
    return settled(texts.mapInArrow(run, "key long, members array<long>, sketch binary"))


def alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that may link by their sketches (key, n, sketch).

    Linked sets differ in a seventh of their summed sizes at most, and so do their sketches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = 7 * sketch_differences(batch.column("x").to_pylist(), batch.column("y").to_pylist()) <= batch.column("n").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(near))

    a = sketches.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("x"))
    b = sketches.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("y"))
    sized = pairs.join(a, "a").join(b, "b").where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
    return sized.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "x", "y").mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard index of 0.75 at least."""
    pairs = settled(alike(pairs, sets.select("key", F.size("members").alias("n"), "sketch")))
    keys = small(settled(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()))
    sets = sets.join(keys, "key", "left_semi")
    a = sets.select(F.col("key").alias("a"), F.col("members").alias("x"))
    b = sets.select(F.col("key").alias("b"), F.col("members").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(a, "a").join(b, "b").where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """(place, segment, key, shared, core, common, size) for the rarest shingles of each set.

    ``shared`` counts the sets that have the shingle. Of n shingles, n - 0.75 n + 1 suffice: linked
    sets have one of those in common. ``core`` names the set's shingles that many sets share, ``common`` counts them.
    ``place`` is how many rarer ones the set has.
    """
    each = sets.select("key", F.explode("members").alias("segment"))
    counted = each.withColumn("shared", F.count("*").over(Window.partitionBy("segment")))
    ranked = counted.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("shared", "segment"))).alias("all"))
    enough = F.size("all") - F.ceil(F.size("all") * 3 / 4) + 1
    core = F.filter("all", lambda x: x["shared"] > COSTLY)
    rare = F.posexplode(F.slice("all", F.lit(1), enough.cast("int"))).alias("place", "one")
    return ranked.select("key", F.xxhash64(core).alias("core"), F.size(core).alias("common"), F.size("all").alias("size"), rare).select("place", "one.segment", "key", "one.shared", "core", "common", "size")


#: Whether two sets can link if this is the rarest shingle they share: all others come after it in both.
REACHABLE = "7 * least(size - place, size_2 - place_2) >= 3 * (size + size_2)"


def pairs_within(segments: DataFrame) -> DataFrame:
    """Pairs of sets that share a segment, with all that link."""
    other = segments.select("segment", *[F.col(c).alias(f"{c}_2") for c in ("key", "place", "size")])
    return segments.join(other, "segment").where("key < key_2").where(REACHABLE).select(F.col("key").alias("a"), F.col("key_2").alias("b")).distinct()


def pairs_with_heads(segments: DataFrame, heads: DataFrame) -> DataFrame:
    """Pairs of a set and a head (key) that share a segment but no root, with all that link."""
    right = segments.join(heads, "key", "left_semi")
    right = right.select("segment", *[F.col(c).alias(f"{c}_2") for c in ("key", "root", "place", "common", "size")])
    possible = "root != root_2 and 7 * least(common, common_2) >= 3 * (size + size_2)"
    return segments.join(right, "segment").where(possible).where(REACHABLE).select(F.least("key", "key_2").alias("a"), F.greatest("key", "key_2").alias("b"))


def overlapping(found: DataFrame, costly: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough segments to link.

    Linked sets share more segments than either can spare. Only costly ones (key, n) were not counted. An
    eighth is let off, as two signatures of one long set may look the same.
    """
    pairs = found.where("shared > 0").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.first("spare").alias("spare"))
    counts = small(costly.select("key", "n"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.withColumnsRenamed({"key": side, "n": f"n_{side}"}), side, "left")
    missed = F.least(F.coalesce("n_a", F.lit(0)), F.coalesce("n_b", F.lit(0)))
    return pairs.where(F.col("shared") + missed + F.floor(F.col("spare") / 8) > F.col("spare")).select("a", "b")


def representatives(costly: DataFrame) -> DataFrame:
    """Pairs of each set with the head of its core and with some representatives of its costly segments.

    A segment is represented by the set with the fewest shingles of its own, which the others of a family
    of copies resemble most, and by any one.
    """
    own = costly.select("key", "core").distinct().join(core_heads(costly), "core").select("key", F.col("head").alias("partner"))
    who = F.struct((F.col("size") - F.col("common")).alias("rare"), "key", "size")
    chosen = costly.groupBy("segment").agg(F.array(F.min(who), F.min_by(who, F.xxhash64("key", "segment"))).alias("chosen"))
    met = costly.join(chosen, "segment").select("key", "size", F.explode("chosen").alias("other"))
    met = met.where("key != other.key and 4 * least(size, other.size) >= 3 * greatest(size, other.size)")
    tried = met.groupBy("key").agg(F.slice(F.sort_array(F.collect_set("other")), 1, PARTNERS).alias("tried"))
    both = own.where("key != partner").unionByName(tried.select("key", F.explode("tried.key").alias("partner")))
    return both.select(F.least("key", "partner").alias("a"), F.greatest("key", "partner").alias("b"))


def core_heads(costly: DataFrame) -> DataFrame:
    """The smallest set of each core, as (core, head)."""
    return costly.groupBy("core").agg(F.min_by("key", F.struct("size", "key")).alias("head"))


def join_sets(pairs: DataFrame, costly: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all that linked sets connect, among the pairs (a, b) and within costly segments.

    Each set is compared with its first partner and with representatives before, so that families of
    copies need few pairs. After that only links between still unconnected sets matter, and those with a
    rare shingle in common are among the pairs. Two other sets overlap in their cores only. Then whoever
    links with any set of some core also links with the smallest set of that core, its head. So comparing
    each set with heads connects all that belongs together.
    """
    first = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    edges = settled(verified(first.unionByName(representatives(costly)).distinct(), sets))
    roots = connected(edges)
    for side in ("a", "b"):
        pairs = pairs.join(roots.withColumnsRenamed({"node": side, "root": f"root_{side}"}), side, "left")
    left = pairs.where("coalesce(root_a, a) != coalesce(root_b, b)").select("a", "b")
    named = costly.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = named.groupBy("segment").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_sets = settled(named.join(mixed, "segment", "left_semi"))
    across = pairs_with_heads(open_sets, core_heads(costly).select(F.col("head").alias("key")))
    return settled(edges.unionByName(verified(left.unionByName(across).distinct(), sets)))


def link_documents(docs: DataFrame) -> DataFrame:
    """Number of shingles and connected component of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A component is named by its
    smallest doc_id. A null text or one without words has no shingles and links with nothing.
    Repeated rows each get a result.
    """
    return link_texts(docs).select("doc_id", "n_shingles", "component_id")


def link_texts(docs: DataFrame) -> DataFrame:
    """The same with ``text_key``, the text's hash, and ``root``, which tells components apart even
    where no document has an id; it is null for texts without shingles."""
    described = settled(describe_sets(docs))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = max(partitions, -(-total // TASK_SIGNATURES))
    found = cut_lineage(signature_blocks(docs, buckets).groupBy("bucket").applyInArrow(match_bucket, MATCHES))

    sketches = described.where("n_shingles > 2").groupBy("key").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    costly = cut_lineage(found.where("shared = 0").groupBy(F.col("b").alias("key")).agg(F.count("*").alias("n"), F.first("spare").alias("spare")))
    pairs = settled(alike(overlapping(found, costly), sketches))
    bound = costly.where("n > spare").select("key")
    needed = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).union(bound).distinct()
    sets = load_sets(docs, described, needed)
    finer = cut_lineage(rarest_shingles(sets.join(bound, "key", "left_semi")))
    pairs = settled(pairs.union(pairs_within(finer.where(F.col("shared") <= COSTLY))).distinct())
    edges = join_sets(pairs, finer.where(F.col("shared") > COSTLY), sets)

    roots = connected(edges).withColumnRenamed("node", "key")
    smallest = described.where("key != 0").groupBy("key").agg(F.min("doc_id").alias("low")).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = smallest.groupBy("root").agg(F.min("low").alias("component_id"))
    component = smallest.join(named, "root").select("key", "root", "component_id")
    return described.join(component, "key", "left").select("doc_id", "text_key", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))
