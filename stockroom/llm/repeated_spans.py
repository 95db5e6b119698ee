"""Exact removal of long byte strings that occurred earlier in a corpus.

A string of 100 bytes that starts at a byte is that byte's suffix, cut off. Sorting all suffixes would
bring equal strings together, but most strings occur once. So each string is filed under an anchor: its
40 bytes of smallest hash. Neighbouring strings mostly have the same anchor and travel as one stretch of
text. Stretches that are equal as a whole need no sorting: all but the earliest are repeats. What
remains are different stretches under one anchor, as at the borders of a shared passage. Their suffixes
are sorted deep-shallow: multikey quicksort orders them by their first 32 bytes, then blind tries order
those that still agree.

A place is one number: 31 bits of the text's hash, then 31 bits of the byte's offset. The hash keeps
rows apart that share an id but not their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.texts import U64, as_long, exact_hashes, take_ragged, text_slices
from stockroom.session import work_folder

#: Bytes of a string that may not occur twice.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 40
#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 32
#: Stretches of one anchor that are sorted together; more are sorted in parts and merged by hash.
TOGETHER = 20_000
#: Stretches sorted in one go, for anchors with few of them.
BLOCK = 30_000

OFFSET_BITS = 31
STRETCHES = "anchor long, content long, doc long, place long, span int"
FILED = "doc long, place long, span int, anchor long, part int"
SORTED = "doc long, place long, span int, anchor long, string long"


def anchored_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, first string and number of strings of each stretch of the texts in ``data``."""
    starts = np.arange(max(0, len(data) - ANCHOR + 1))
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    # The low seven bits hold the distance to the smallest hash, so that the leftmost wins a tie.
    least = exact_hashes(data, starts, starts + ANCHOR) & ~U64(127)
    width, reach = 1, LENGTH - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:] + U64(step))
        width += step
    anchors = np.arange(len(least)) + (least & U64(127)).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    first = np.flatnonzero(np.cumsum(whole)[: len(anchors)])
    anchors = anchors[first]
    new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(first) else first
    return anchors[new], first[new], np.diff(np.append(new, len(first)))


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all stretches; of equal ones in a slice only the earliest keeps its anchor."""
    for batch in batches:
        docs, tags = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc", "tag"))
        for a, _, data, offsets in text_slices(batch.column("text"), 4 << 20):
            at, first, span = anchored_stretches(data, offsets)
            if not len(at):
                continue
            anchor = exact_hashes(data, at, at + ANCHOR)
            content = exact_hashes(data, first, first + span + LENGTH - 1)
            row = np.searchsorted(offsets, first, "right") - 1
            doc, place = docs[a + row], (tags[a + row] << OFFSET_BITS) + first - offsets[row]
            order = np.lexsort((place, doc, content, anchor))
            same = np.zeros(len(order), bool)
            x, y = order[1:], order[:-1]
            same[x] = (anchor[x] == anchor[y]) & (content[x] == content[y])
            # Rows that repeat id and text are one document, whose strings do not repeat each other.
            twin = np.zeros(len(order), bool)
            twin[x] = same[x] & (doc[x] == doc[y]) & (place[x] == place[y])
            # Neighbouring repeats become one row without an anchor.
            again = np.flatnonzero(same & ~twin)
            joined = np.zeros(len(again), bool)
            joined[1:] = (doc[again][1:] == doc[again][:-1]) & (place[again][1:] == place[again][:-1] + span[again][:-1])
            heads = np.flatnonzero(~joined)
            total = np.add.reduceat(span[again], heads) if len(heads) else span[:0]
            keep, again = np.flatnonzero(~same), again[heads]
            yield pa.record_batch(
                [
                    pa.concat_arrays([as_long(anchor[keep]), pa.nulls(len(again), pa.int64())]),
                    as_long(np.concatenate([content[keep], content[again]])),
                    pa.array(np.concatenate([doc[keep], doc[again]])),
                    pa.array(np.concatenate([place[keep], place[again]])),
                    pa.array(np.concatenate([span[keep], total]).astype(np.int32)),
                ],
                names=["anchor", "content", "doc", "place", "span"],
            )


def file_stretches(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Tell repeated stretches from those to sort, in rows ordered by anchor, content and place.

    Repeats come and go without an anchor. Stretches that share an anchor with different ones keep it.
    Those of a very frequent anchor are dealt into parts from 1 on. All others are dropped.
    """
    names = ["anchor", "content", "doc", "place", "span"]
    held = [np.zeros(0, np.int64)] * 5
    last, part = None, 0

    def results(rows: list[np.ndarray], goes_on: bool) -> pa.RecordBatch:
        nonlocal last, part
        anchor, content, doc, place, span = rows
        before = [np.concatenate([[x[0] if last is None else y], x[:-1]]) for x, y in zip(rows, last or [0] * 5, strict=True)]
        same_anchor = anchor == before[0]
        same = same_anchor & (content == before[1])
        twin = same & (doc == before[2]) & (place == before[3])
        if last is None:
            same_anchor[0] = same[0] = twin[0] = False
        group = np.cumsum(~same_anchor)
        different = np.bincount(group, ~same)[group] > 1
        parts = np.zeros(len(anchor), np.int32)
        part = part if same_anchor[0] else 0
        if part:
            parts[group == group[0]] = part + 1
        if goes_on:
            parts[group == group[-1]] = part + 1
            part += 1
        else:
            part = 0
        last = [x[-1] for x in rows]
        sort = ~same & (different | (parts > 0))
        out = np.flatnonzero((same & ~twin) | sort)
        return pa.record_batch(
            [pa.array(doc[out]), pa.array(place[out]), pa.array(span[out].astype(np.int32)), pa.array(anchor[out], mask=~sort[out]), pa.array(parts[out])],
            names=["doc", "place", "span", "anchor", "part"],
        )

    for batch in batches:
        known = batch.column("anchor").null_count
        if known:
            parts = pa.array(np.zeros(known, np.int32))
            yield pa.record_batch([*(batch.column(n).slice(0, known) for n in ("doc", "place", "span", "anchor")), parts], names=["doc", "place", "span", "anchor", "part"])
        batch = batch.slice(known)
        if not len(batch):
            continue
        held = [np.concatenate([x, batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64)]) for x, n in zip(held, names, strict=True)]
        cut = int(np.searchsorted(held[0], held[0][-1]))
        goes_on = len(held[0]) - cut > together
        cut = len(held[0]) if goes_on else cut
        if cut:
            yield results([x[:cut] for x in held], goes_on)
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield results(held, False)


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each filed stretch, cut out of its document."""
    for batch in batches:
        stretches = batch.column("stretches")
        ends = stretches.offsets.to_numpy()
        fields = stretches.values
        doc = batch.column("doc").to_numpy(zero_copy_only=False)
        for a, b, data, offsets in text_slices(batch.column("text")):
            place, span, anchor, part = (fields.field(n).to_numpy(zero_copy_only=False)[ends[a] : ends[b]] for n in ("place", "span", "anchor", "part"))
            row = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
            lengths = span.astype(np.int64) + LENGTH - 1
            cut = take_ragged(data, offsets[row] + (place & ((1 << OFFSET_BITS) - 1)), lengths)
            stops = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(stops), pa.py_buffer(np.ascontiguousarray(cut))])
            yield pa.record_batch([pa.array(anchor), pa.array(part), pa.array(doc[a + row]), pa.array(place), binary], names=["anchor", "part", "doc", "place", "bytes"])


def _regroup(order: np.ndarray, head: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort the groups in ``slots`` by key and split them; returns the sorted keys."""
    by = np.lexsort((keys, head[slots]))
    order[slots], keys = order[slots][by], keys[by]
    new = np.ones(len(slots), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (head[slots][1:] != head[slots][:-1])
    head[slots] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
    return keys


def _unsettled(head: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Those of ``slots`` whose group has more than one member."""
    edge = np.append(np.flatnonzero(np.concatenate([[True], head[slots][1:] != head[slots][:-1]])), len(slots)) if len(slots) else np.zeros(1, np.int64)
    sizes = np.diff(edge)
    return slots[np.repeat(sizes > 1, sizes)]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the 100-byte strings at ``starts`` within each group, deep-shallow.

    Returns the order, and for each of its slots the first slot with the same string and group. Equal
    strings keep no particular order. All groups are worked on at once.
    """
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(U64)
    for width in (1, 2, 4):
        words = (words[:-width] << U64(8 * width)) | words[width:]
    order = np.argsort(group, kind="stable")
    head = np.searchsorted(group[order], group[order])
    slots = _unsettled(head, np.arange(len(order)))
    # Multikey quicksort with characters of eight bytes.
    for depth in range(0, SHALLOW, 8):
        _regroup(order, head, slots, words[starts[order[slots]] + depth])
        slots = _unsettled(head, slots)
    # Blind tries: one member of each group lays down a path, and the others branch off it where they
    # first differ. Only the branch's depth and byte are kept; each branch is then treated alike.
    while len(slots):
        size = np.bincount(head[slots], minlength=len(order))
        own, path = starts[order[slots]], starts[order[head[slots] + size[head[slots]] // 2]]
        keys = np.full(len(slots), 128 << 8)
        left = np.arange(len(slots))
        for depth in [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]:
            a, b = words[own[left] + depth], words[path[left] + depth]
            differ = a != b
            at, a, b = left[differ], a[differ], b[differ]
            skip = sum(((a ^ b) < (U64(1) << U64(8 * i))).astype(np.int64) for i in range(1, 8))
            byte = ((a >> (8 * (7 - skip)).astype(U64)) & U64(255)).astype(np.int64)
            keys[at] = (np.where(a < b, depth + skip, 256 - depth - skip) << 8) + byte
            left = left[~differ]
        keys = _regroup(order, head, slots, keys)
        slots = _unsettled(head, slots[keys != 128 << 8])
    return order, head


def sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find strings that occur earlier under the same anchor, in rows ordered by anchor and part.

    Repeats come out without an anchor. Of a frequent anchor that was dealt into parts, the earliest
    place of each string in this part comes out with the string's hash, to be compared between parts.
    """

    def results(block: pa.Table) -> pa.RecordBatch:
        anchor, part, doc, place = (block.column(n).to_numpy() for n in ("anchor", "part", "doc", "place"))
        group = np.cumsum(np.concatenate([[False], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
        by = np.lexsort((place, doc))
        twin = np.zeros(len(by), bool)
        twin[1:] = (doc[by][1:] == doc[by][:-1]) & (place[by][1:] == place[by][:-1])
        by = by[~twin]
        texts = block.column("bytes").combine_chunks().take(pa.array(by)).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        spans = np.diff(ends) - LENGTH + 1
        stretch = np.repeat(np.arange(len(by)), spans)
        inner = np.arange(len(stretch)) - np.repeat(np.cumsum(spans) - spans, spans)
        starts = ends[stretch] + inner
        order, head = sort_suffixes(data, starts, group[by][stretch])
        # Suffixes are numbered by document and place, so the smallest number is the earliest.
        heads = np.flatnonzero(head == np.arange(len(head)))
        repeated = np.ones(len(order), bool)
        earliest = np.minimum.reduceat(order, heads)
        repeated[earliest] = False
        new = repeated.copy()
        new[1:] &= ~repeated[:-1] | (stretch[1:] != stretch[:-1])
        runs = np.flatnonzero(new)
        counts = np.bincount(np.cumsum(new)[repeated] - 1, minlength=len(runs)) if len(runs) else runs
        open_ones = np.sort(earliest[part[by][stretch[earliest]] > 0])
        rows = np.concatenate([runs, open_ones])
        known = np.arange(len(rows)) < len(runs)
        strings = exact_hashes(data, starts[rows], starts[rows] + LENGTH).view(np.int64)
        return pa.record_batch(
            [
                pa.array(doc[by][stretch[rows]]),
                pa.array(place[by][stretch[rows]] + inner[rows]),
                pa.array(np.concatenate([counts, np.ones(len(open_ones))]).astype(np.int32)),
                pa.array(anchor[by][stretch[rows]], mask=known),
                pa.array(strings, mask=known),
            ],
            names=["doc", "place", "span", "anchor", "string"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            held.append(batch.slice(first, BLOCK))
            if sum(map(len, held)) < BLOCK:
                continue
            block = pa.Table.from_batches(held)
            anchor, part = block.column("anchor").to_numpy(), block.column("part").to_numpy()
            cut = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1]))[-1:] + 1
            if len(cut):
                yield results(block.slice(0, cut[0]))
                held = block.slice(cut[0]).to_batches()
    if sum(map(len, held)):
        yield results(pa.Table.from_batches(held))


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut every repeated string out of its document."""
    for batch in batches:
        repeats = batch.column("repeats")
        ends = np.concatenate([[0], np.cumsum(repeats.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
        fields = repeats.flatten()
        places, counts = (fields.field(n).to_numpy(zero_copy_only=False) for n in ("place", "span"))
        for a, b, data, offsets in text_slices(batch.column("text")):
            row = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
            first = offsets[row] + (places[ends[a] : ends[b]] & ((1 << OFFSET_BITS) - 1))
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + counts[ends[a] : ends[b]] + LENGTH - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            start = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
            stop = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
            of = np.searchsorted(offsets, start, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(start - offsets[of]), pa.array(stop - offsets[of])], names=["start", "stop"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets).astype(np.int32)), spans)
            kept = [data[x:y][~gone[x:y]].tobytes() for x, y in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([batch.column("doc_id").slice(a, b - a), pa.array(np.diff(offsets)), lists, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also starts earlier in the corpus.

    Texts are UTF-8 bytes. Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (start, stop) and the ``kept`` bytes, which may
    begin or end inside a character. A null text counts as empty; a null id comes after all others.
    Rows with the same id and text are one document and get the same result; rows with the same id
    and different texts follow each other in a fixed order. Other columns are ignored. Stretches of one
    anchor beyond ``together`` are sorted in parts, with the same result.
    """
    spark = docs.sparkSession
    tag = F.xxhash64("text").bitwiseAND(F.lit((1 << 31) - 1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), tag.alias("tag"), "text")
    folder = work_folder(spark, "repeated-spans")
    of_text = ["doc", F.shiftright("place", OFFSET_BITS).alias("tag")]

    # Repeats that a task found by itself have no anchor; the hash of their content spreads them.
    found = texts.where(F.octet_length("text") >= LENGTH).select("doc", "tag", "text").mapInArrow(find_stretches, STRETCHES)
    found = found.repartition(F.coalesce("anchor", "content")).sortWithinPartitions("anchor", "content", "doc", "place")
    found.mapInArrow(partial(file_stretches, together=together), FILED).write.parquet(f"{folder}/filed")
    filed = spark.read.schema(FILED).parquet(f"{folder}/filed")

    unsorted = filed.where("anchor is not null").groupBy(*of_text).agg(F.collect_list(F.struct("place", "span", "anchor", "part")).alias("stretches"))
    cut = texts.join(unsorted, ["doc", "tag"]).select("doc", "text", "stretches").mapInArrow(cut_stretches, "anchor long, part int, doc long, place long, bytes binary")
    cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(sort_stretches, SORTED).write.parquet(f"{folder}/sorted")
    ordered = spark.read.schema(SORTED).parquet(f"{folder}/sorted")

    between = Window.partitionBy("anchor", "string").orderBy("doc", "place")
    later = ordered.where("anchor is not null").withColumn("n", F.row_number().over(between)).where("n > 1")
    repeats = filed.where("anchor is null").select("doc", "place", "span")
    for part in (ordered.where("anchor is null"), later):
        repeats = repeats.unionByName(part.select("doc", "place", "span"))
    repeats = repeats.groupBy(*of_text).agg(F.collect_list(F.struct("place", "span")).alias("repeats"))
    removed = texts.join(repeats, ["doc", "tag"], "left").select("doc_id", "text", "repeats")
    return removed.mapInArrow(remove_spans, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
