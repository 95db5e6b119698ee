"""Score texts with a class-based bigram model whose word classes come from exchange clustering.

A token's probability is that of its class after the previous token's class, times that of the
token within its class. Exchange clustering moves words to the class that raises the likelihood of
the class bigrams most. It starts with the most frequent words, one at a time, and groups of like
endings for all others. Then every word with ``LEAST`` occurrences leaves its group and chooses its
class by the classes of its neighbours, in sweeps over the whole vocabulary. Only rarer and unseen
words keep the class of their ending.

Word counts, encoded texts and counts of neighbours stay in Spark. The driver and the broadcasts hold
the counts of ``FREQUENT`` words, ``PART`` hashes at a time, and a few bytes for each word of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stockroom.llm.language_id import fold
from stockroom.llm.near_duplicates import settled
from stockroom.llm.texts import U64, as_long, find_words, hash_words, lower_table, mix, text_slices
from stockroom.session import cut_lineage

#: Words that are exchanged one by one, groups of endings for rare words, and classes.
WORDS, ENDINGS, CLASSES = 1000, 250, 60
#: Occurrences from which on a word has its own class; rarer and unseen ones have that of their ending.
LEAST = 3
#: Words whose codes are broadcast at a time, and words of a block whose classes one task chooses.
PART, BLOCK = 4_000_000, 10_000
#: Counts that a task gathers before it adds them up and, where half of them are left, passes them on.
GATHERED = 1_000_000
#: Words whose counts are broadcast; the counts of all others are joined.
FREQUENT = 200_000
#: Sweeps over the most frequent words, and then over all words.
SWEEPS, WHOLE_SWEEPS = 6, 3
END = ENDINGS

SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def ending_groups(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The group of each word by its last three bytes, lower-cased."""
    low = lower_table()[data].astype(U64)
    key = np.zeros(len(starts), U64)
    for back in (1, 2, 3):
        at = stops - back
        key = key * U64(257) + np.where(at >= starts, low[np.maximum(at, 0)] + U64(1), U64(0))
    return (mix(key) % U64(ENDINGS)).astype(np.int64)


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum (word, group, count) columns by word."""
    word, group, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    distinct, first, inverse = np.unique(word, return_index=True, return_inverse=True)
    return distinct, group[first], np.bincount(inverse, n, len(distinct)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every distinct lower-cased word, by its hash, with its group of endings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0

        def out() -> pa.RecordBatch:
            word, group, n = merge_counts(parts)
            return pa.record_batch([as_long(word), pa.array(group), pa.array(n)], names=["word", "ending", "n"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                starts, stops, _ = find_words(data, offsets)
                if len(starts):
                    word, at, n = np.unique(hash_words(data, starts, stops), return_index=True, return_counts=True)
                    parts.append((word, ending_groups(data, starts[at], stops[at]), n))
                    held += len(word)
                if held > GATHERED:
                    parts = [merge_counts(parts)]
                    held = len(parts[0][0])
                    if held > GATHERED // 2:
                        yield out()
                        parts, held = [], 0
        if parts:
            yield out()

    return docs.select("text").mapInArrow(run, "word long, ending long, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent of the counted words, ``most`` at most.

    Words are taken by classes of frequency, of which there are few, so no task sorts or gathers them.
    """
    grade = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(grade.alias("grade")).agg(F.count("*").alias("words")).orderBy(F.desc("grade")).collect()
    held, least = 0, None
    for row in sizes:
        held += row["words"]
        if held > most:
            break
        least = row["grade"]
    return counts.where(F.lit(False) if least is None else grade >= least)


@dataclass
class Vocabulary:
    """Codes of words: the place of each word with ``LEAST`` occurrences among all such, by hash.

    Other words have -1 less their group of endings, and the end of a text is the last group. So
    arrays over all codes hold the groups at their end, in reverse.
    """

    size: int
    endings: np.ndarray  # group of endings of each code
    parts: list[tuple[int, Broadcast]]  # first code and sorted hashes of each range of hashes
    first: np.ndarray  # codes of the most frequent words


def number_words(counts: DataFrame, first: np.ndarray) -> Vocabulary:
    """Give codes to the counted words; the driver holds ``PART`` words at a time, about."""
    known = counts.where(F.col("n") >= LEAST).select("word", "ending")
    ranges = max(1, -(-known.count() // PART))
    size, endings, parts, codes = 0, [], [], []
    for i in range(ranges):
        low, high = ((k << 64) // ranges - (1 << 63) for k in (i, i + 1))
        found = known.where(F.col("word").between(low, high - 1)).toArrow()
        order = np.argsort(found["word"].to_numpy())
        words = found["word"].to_numpy()[order]
        endings.append(found["ending"].to_numpy()[order].astype(np.uint8))
        parts.append((size, counts.sparkSession.sparkContext.broadcast(words)))
        codes.append(size + np.flatnonzero(np.isin(words, first)))
        size += len(words)
    return Vocabulary(size, np.concatenate(endings), parts, np.concatenate(codes))


def encode(docs: DataFrame, vocabulary: Vocabulary, then: Callable[[Iterator], Iterator] | None = None, schema: str | StructType | None = None) -> DataFrame:
    """Add ``codes``, the codes of each text's words and its end as 32-bit numbers.

    Each range of the vocabulary takes a pass of its own, so that tasks hold one at a time. ``then``
    turns the encoded batches into those of ``schema`` within the last pass, in the same Python worker.
    """

    def fill(first_code: int, shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = shared.value
            for batch in batches:
                for first, last, data, offsets in text_slices(batch.column("text")):
                    part = batch.slice(first, last - first)
                    starts, stops, rows = find_words(data, offsets)
                    hashes = hash_words(data, starts, stops).view(np.int64)
                    place = np.arange(len(hashes)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                    if first_code:
                        codes = chain(part.column("codes"))[1:].copy()
                    else:
                        codes = np.full(len(hashes) + len(rows) - 1, -1 - END, np.int32)
                        codes[place] = -1 - ending_groups(data, starts, stops)
                    if len(words):
                        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                        hit = words[at] == hashes
                        codes[place[hit]] = first_code + at[hit]
                    ends = ((rows + np.arange(len(rows))) * 4).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
                    kept = [c for c in part.schema.names if c != "codes"]
                    yield pa.record_batch([*(part.column(c) for c in kept), column], names=[*kept, "codes"])

        return run

    coded = StructType([*docs.schema.fields, StructField("codes", BinaryType())])
    *earlier, last = [fill(first_code, shared) for first_code, shared in vocabulary.parts]
    for step in earlier:
        docs = settled(docs.mapInArrow(step, coded))
    if then is None:
        return docs.mapInArrow(last, coded)
    return docs.mapInArrow(lambda batches: then(last(batches)), schema)


def chain(codes: pa.Array) -> np.ndarray:
    """The codes of all texts behind one leading end."""
    return np.frombuffer(b"".join([np.int32(-1 - END).tobytes(), *codes.to_pylist()]), np.int32)


def count_bigrams(texts: DataFrame, item: np.ndarray, size: int) -> np.ndarray:
    """Counts of adjacent items over all encoded texts, as a square matrix; ``item`` is that of each code."""
    shared = texts.sparkSession.sparkContext.broadcast(item)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 500):
                items = shared.value[chain(batch.column("codes").slice(first, 500))].astype(np.int64)
                pair, n = np.unique(items[:-1] * size + items[1:], return_counts=True)
                counts[pair] += n
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["pair", "n"])

    found = texts.select("codes").mapInArrow(run, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def sum_cells(cells: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted cells with their summed counts."""
    cell, n = np.concatenate(cells), np.concatenate(counts)
    order = np.argsort(cell)
    cell, n = cell[order], n[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[first], np.add.reduceat(n, first) if len(first) else n


def pack(values: np.ndarray) -> bytes:
    """The numbers by place of their bytes, so that the high ones, mostly zeros, compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def best_classes(after: np.ndarray, before: np.ndarray, old: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class under whose bigrams each word's neighbours are likeliest.

    ``after`` and ``before`` count the classes beside each word. A word's own share is taken out of
    its old class first. The last class is that of ends and takes no words.
    """

    def logs(x: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(x, 0) + 0.5)

    rows, columns, s, p = table.sum(axis=1), table.sum(axis=0), after.sum(axis=1), before.sum(axis=1)
    gain = after @ logs(table).T + before @ logs(table) - np.outer(s, logs(rows)) - np.outer(p, logs(columns))
    stay = (after * logs(table[old] - after)).sum(axis=1) + (before * logs(table.T[old] - before)).sum(axis=1)
    gain[np.arange(len(old)), old] = stay - s * logs(rows[old] - s) - p * logs(columns[old] - p)
    return gain[:, :-1].argmax(axis=1)


def exchange_words(texts: DataFrame, vocabulary: Vocabulary, label: np.ndarray) -> np.ndarray:
    """One sweep over the whole vocabulary: the new class of each code.

    All words move at once, by the classes of the last sweep. The most frequent ones and the groups of
    endings stay, as they were exchanged one by one.
    """
    table = count_bigrams(texts, label, CLASSES)
    shared = texts.sparkSession.sparkContext.broadcast((label, table))
    width = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            cell, n = sum_cells(cells, counts)
            block = cell // (width * BLOCK)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(cell)], strict=True))
            return pa.record_batch([pa.array(block[first]), pa.array([pack(np.diff(cell[a:b], prepend=0)) for a, b in spans], pa.binary()), pa.array([pack(n[a:b]) for a, b in spans], pa.binary())], names=["block", "cells", "counts"])

        for batch in batches:
            for first in range(0, len(batch), 500):
                codes = chain(batch.column("codes").slice(first, 500)).astype(np.int64)
                classes = shared.value[0][codes].astype(np.int64)
                cell = np.concatenate([codes[:-1] * width + classes[1:], codes[1:] * width + CLASSES + classes[:-1]])
                cell, n = np.unique(cell[cell >= 0], return_counts=True)
                cells.append(cell)
                counts.append(n)
                if sum(map(len, cells)) > GATHERED:
                    merged = sum_cells(cells, counts)
                    cells, counts = [merged[0]], [merged[1]]
                    if len(merged[0]) > GATHERED // 2:
                        yield out()
                        cells, counts = [], []
        if cells:
            yield out()

    def choose(rows: pa.Table) -> pa.Table:
        block = rows.column("block")[0].as_py()
        old, bigrams = shared.value
        old = old[: len(old) - ENDINGS - 1][block * BLOCK : (block + 1) * BLOCK]
        cells = [np.cumsum(unpack(x)) for x in rows.column("cells").to_pylist()]
        cell, n = sum_cells(cells, [unpack(x) for x in rows.column("counts").to_pylist()])
        beside = np.zeros((len(old), width))
        beside.ravel()[cell - block * BLOCK * width] = n
        new = best_classes(beside[:, :CLASSES], beside[:, CLASSES:], old, bigrams)
        return pa.table({"block": pa.array([block]), "label": pa.array([new.astype(np.uint8).tobytes()], pa.binary())})

    out = label.copy()
    blocks = texts.select("codes").mapInArrow(count, "block long, cells binary, counts binary")
    for row in blocks.groupBy("block").applyInArrow(choose, "block long, label binary").toLocalIterator():
        new = np.frombuffer(row["label"], np.uint8)
        out[row["block"] * BLOCK : row["block"] * BLOCK + len(new)] = new
    out[vocabulary.first] = label[vocabulary.first]
    return out


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each item; the last item (the end of text) keeps a class of its own.

    Each item in turn leaves its class and joins the one where the log likelihood of the class
    bigrams, sum N(c, d) log N(c, d) - sum N(c) log N(c) - sum N(d) log N(d), becomes highest. Ties go to
    the lower class. It ends early when a sweep moves nothing.
    """
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=1), kind="stable")
    label = np.zeros(size, np.int64)
    label[order] = np.arange(size) % (classes - 1)
    label[-1] = classes - 1
    member = np.zeros((size, classes))
    member[np.arange(size), label] = 1
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in order.tolist():
            if w == size - 1 or not bigrams[w].any() and not bigrams[:, w].any():
                continue
            old, own = label[w], bigrams[w, w]
            s, p = after[w].copy(), before[w].copy()
            s[old] -= own
            p[old] -= own
            table[old] -= s
            table[:, old] -= p
            table[old, old] -= own
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            logs = _xlogx(table)
            gain = (_xlogx(table + s) - logs).sum(axis=1) + (_xlogx(table + p[:, None]) - logs).sum(axis=0)
            diagonal = np.diagonal(table)
            gain += _xlogx(diagonal + s + p + own) - _xlogx(diagonal + s) - _xlogx(diagonal + p) + np.diagonal(logs)
            gain -= _xlogx(rows + s.sum() + own) - _xlogx(rows) + _xlogx(columns + p.sum() + own) - _xlogx(columns)
            new = int(gain[:-1].argmax())
            table[new] += s
            table[:, new] += p
            table[new, new] += own
            if new != old:
                moved += 1
                label[w] = new
                after[:, old] -= bigrams[:, w]
                after[:, new] += bigrams[:, w]
                before[:, old] -= bigrams[w]
                before[:, new] += bigrams[w]
        if not moved:
            break
    return label


@dataclass
class ClassModel:
    """What scoring needs on every executor."""

    label: np.ndarray  # class of each code
    step: np.ndarray  # log10 of a class after a class, less that of the class's occurrences
    frequent: np.ndarray  # sorted hashes of frequent words
    frequent_n: np.ndarray
    end_n: int


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """log10 probability of each text of ``docs`` under the model learned from ``train``.

    Both need ``text``; the other columns of ``docs`` are kept unless they have the names added here.
    Words are separated by white space, and each text ends with one end token; a null text is an end
    alone. Unseen words share the weight of half an occurrence. ``base_score`` is the log10 probability
    under smoothed word frequencies alone. Repeated rows are scored once each.
    """
    spark = docs.sparkSession
    counts = cut_lineage(count_words(train))
    texts = train.count()
    total = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    n_train, distinct = total["n"] + texts, total["v"] + bool(texts)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().to_pandas()
    vocabulary = number_words(counts, top["word"].to_numpy(np.int64)[:WORDS])
    encoded = settled(encode(train.select("text"), vocabulary).select("codes"))

    groups = np.arange(END, -1, -1)
    item = np.concatenate([vocabulary.endings, groups]).astype(np.int16) + np.int16(len(vocabulary.first))
    item[vocabulary.first] = np.arange(len(vocabulary.first))
    items = len(vocabulary.first) + ENDINGS + 1
    label = exchange_classes(count_bigrams(encoded, item, items))[item].astype(np.uint8)
    for _ in range(WHOLE_SWEEPS):
        label = exchange_words(encoded, vocabulary, label)

    table = count_bigrams(encoded, label, CLASSES)
    share = (table.sum(axis=0) + 0.5) / (table.sum() + 0.5 * CLASSES)
    step = np.log10((table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5))
    rare = counts.where(F.col("n") < LEAST).groupBy("ending").agg(F.count("*").alias("v")).toArrow().to_pandas()
    words = np.ones(len(label))
    words[-1 - rare["ending"].to_numpy(np.int64)] += rare["v"].to_numpy(float)
    step -= np.log10(table.sum(axis=0) + 0.5 * np.maximum(np.bincount(label, words, CLASSES), 1))
    order = np.argsort(top["word"].to_numpy(np.int64).view(U64))
    model = ClassModel(label, step, top["word"].to_numpy(np.int64).view(U64)[order], top["n"].to_numpy(np.int64)[order], texts)
    shared = spark.sparkContext.broadcast(model)

    names = ["uid", "word", "n_tokens", "n_known", "base", "own"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        end_log = np.log10(m.end_n + 0.5)
        for batch in batches:
            uid = batch.column("uid").to_numpy()
            for first, last, data, offsets in text_slices(batch.column("text")):
                starts, stops, rows = find_words(data, offsets)
                hashes = hash_words(data, starts, stops)
                label = m.label[chain(batch.column("codes").slice(first, last - first))]
                at = np.minimum(np.searchsorted(m.frequent, hashes), max(len(m.frequent) - 1, 0))
                common = m.frequent[at] == hashes if len(m.frequent) else np.zeros(len(hashes), bool)
                log_n = np.log10(m.frequent_n[at] + 0.5) * common if len(m.frequent) else np.zeros(len(hashes))
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in (log_n, common, m.step[label[:-1], label[1:]])]
                base, known = (x[rows[1:]] - x[rows[:-1]] for x in sums[:2])
                own = base + end_log + np.diff(sums[2][rows + np.arange(len(rows))])
                n = np.diff(rows) + 1
                ids = uid[first:last]
                yield pa.record_batch([pa.array(ids), as_long(mix(ids.view(U64))), pa.array(n), pa.array(known.astype(np.int64) + (m.end_n > 0)), pa.array(base + end_log), pa.array(own)], names=names)
                rare = np.flatnonzero(~common)
                row = np.searchsorted(rows, rare, "right") - 1
                zero, none = np.zeros(len(rare), np.int64), np.zeros(len(rare))
                yield pa.record_batch([pa.array(ids[row]), as_long(hashes[rare]), pa.array(zero), pa.array(zero), pa.array(none), pa.array(none)], names=names)

    numbered = docs.withColumn("uid", F.monotonically_increasing_id())
    parts = encode(numbered.select("uid", "text"), vocabulary, run, "uid long, word long, n_tokens long, n_known long, base double, own double")
    found = parts.join(counts.select("word", "n"), "word", "left")
    is_word = F.col("n_tokens") == 0
    log_n = F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)
    sums = found.groupBy("uid").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + log_n) - F.sum("n_tokens") * float(np.log10(n_train + 0.5 * (distinct + 1)))).alias("base_score"),
        F.sum(F.col("own") + log_n).alias("score"),
    )
    added = [x.split()[0] for x in SCORES.split(", ")]
    kept = numbered.select("uid", *[c for c in docs.columns if c not in {*added, "text"}])
    return kept.join(sums, "uid").drop("uid")


def score_held_out(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside fold 1 of 5 and score all."""
    scored = score_texts(docs.select("doc_id", "text"), docs.where(fold(5) != 1))
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), *[x.split()[0] for x in SCORES.split(", ")])
