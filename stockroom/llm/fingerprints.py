"""Document fingerprints from content-defined chunks.

A rolling gear hash over the text's bytes proposes cut points that depend on nearby content only,
so an insertion moves them along with the text. Chunk sizes are normalised: up to the usual size a
cut needs a rarer hash than beyond it. A fingerprint is the set of the chunks' digests with their
lengths. The share of text in common chunks measures how much of one text another contains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.texts import U64, exact_hashes, mix, text_slices

#: Bytes that a chunk has at least, and from which on the common kind of cut is taken.
LEAST, USUAL = 8, 24
#: Hash bits that must be zero at a rare and at a common cut.
RARE_BITS, COMMON_BITS = 5, 3

SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

_GEAR = mix(np.arange(1, 257, dtype=U64))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash at every byte, over the 16 bytes that end there, by doubling the window."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        longer = h.copy()
        longer[width:] += h[:-width] << U64(width)
        h = longer
    return h


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of the texts lying between the offsets; text ends are always cuts."""
    hashes = gear_hashes(data)
    # Near the start of a text the hash still holds bytes of the one before.
    inside = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)) >= 15
    common, rare = (np.flatnonzero(((hashes >> U64(16 - bits)) & U64((1 << bits) - 1) == 0) & inside) + 1 for bits in (COMMON_BITS, RARE_BITS))
    points = np.union1d(common, offsets)
    end = offsets[np.minimum(np.searchsorted(offsets, points, "right"), len(offsets) - 1)]
    past = np.iinfo(np.int64).max
    rare, common = np.append(rare, past), np.append(common, past)
    early = rare[np.searchsorted(rare, points + LEAST)]
    late = common[np.searchsorted(common, points + USUAL)]
    following = np.searchsorted(points, np.minimum(np.where(early < points + USUAL, early, late), end)).tolist()
    cuts, i, last = [], 0, len(points) - 1
    while i < last:
        i = following[i]
        cuts.append(i)
    return points[np.array(cuts, np.int64)]


def chunk_sets(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct chunk digests of each text, with the chunks' lengths."""
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_binary()).cast(pa.large_string())):
        stops = cut_points(data, offsets) if len(data) else np.zeros(0, np.int64)
        starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)[: len(stops)]
        digests = (exact_hashes(data, starts, stops) >> U64(32)).astype(np.uint32)
        rows = np.searchsorted(starts, offsets)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            digest, at = np.unique(digests[a:b], return_index=True)
            out.append((digest, (stops[a:b] - starts[a:b])[at]))
    return out


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Bytes in common chunks over the bytes in chunks of the larger text; 1 for two empty texts."""
    most = max(a[1].sum(), b[1].sum())
    if not most:
        return 1.0
    at = np.searchsorted(b[0], a[0])
    at[at == len(b[0])] = 0
    return float(a[1][b[0][at] == a[0]].sum() / most) if len(b[0]) else 0.0


def encode(chunks: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: four bytes of digest and two of length for each chunk."""
    record = np.zeros(len(chunks[0]), [("digest", "<u4"), ("length", "<u2")])
    record["digest"], record["length"] = chunks[0], np.minimum(chunks[1], 65535)
    return base64.b64encode(record.tobytes()).decode()


def in_id_order(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents into id ranges, each followed by the first document of the next range.

    Adds ``range`` and ``follower``; the last range is followed by the first document of all. Range
    borders are existing ids, found from the id column alone, so rows are shuffled once.
    """
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    row = docs.select(F.percentile_approx("doc_id", shares, 10 * ranges).alias("cuts"), F.min("doc_id").alias("first")).first()
    first = row["first"]
    cuts = np.array(sorted({x for x in row["cuts"] or [] if x > first}), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            own = np.searchsorted(cuts, ids, "right")
            guards = np.flatnonzero(np.isin(ids, cuts) | (ids == first))
            before = np.where(ids[guards] == first, len(cuts), own[guards] - 1)
            rows = batch.take(pa.array(np.concatenate([np.arange(len(ids)), guards])))
            parts = pa.array(np.concatenate([own, before]).astype(np.int32))
            follower = pa.array(np.repeat([False, True], [len(ids), len(guards)]))
            yield pa.record_batch([*rows.columns, parts, follower], names=["doc_id", "text", "range", "follower"])

    dealt = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, "doc_id long, text string, range int, follower boolean")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "follower", "doc_id", "text")


def fingerprint_documents(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited form, and compare them.

    The edited form replaces the last quarter of the code points by the first as many of the next
    document in id order (after the last: the first). A null text counts as empty. Rows that repeat
    an id follow each other by text, and each gets its own result. Rows without an id are left out.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bool, str]] = []

        def results(rows: list[tuple[int, int, bool, str]]) -> Iterator[pa.RecordBatch]:
            """For all rows but the last, which is the next one's predecessor at most."""
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if not a[2] and a[0] == b[0]]
            if not pairs:
                return
            edited = []
            for (_, _, _, text), (_, _, _, following) in pairs:
                n = len(text) // 4
                edited.append((text[: len(text) - n] + following[:n]).encode())
            own = chunk_sets([x[3].encode() for x in rows])
            place = [i for i, (a, b) in enumerate(zip(rows, rows[1:], strict=False)) if not a[2] and a[0] == b[0]]
            changed = chunk_sets(edited)
            yield pa.record_batch(
                [
                    pa.array([a[1] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in edited]),
                    pa.array([encode(own[i]) for i in place]),
                    pa.array([encode(x) for x in changed]),
                    pa.array([likeness(own[i], x) for i, x in zip(place, changed, strict=True)]),
                    pa.array([likeness(own[i], own[i + 1]) for i in place]),
                ],
                names=[x.split()[0] for x in SCHEMA.split(", ")],
            )

        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                text = [x or "" for x in part.column("text").to_pylist()]
                held += zip(part.column("range").to_pylist(), part.column("doc_id").to_pylist(), part.column("follower").to_pylist(), text, strict=True)
                yield from results(held)
                held = held[-1:]

    return in_id_order(docs, ranges).mapInArrow(run, SCHEMA)
