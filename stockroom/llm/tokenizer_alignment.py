"""Align the tokens of two tokenizers and count which tokens meet, over a whole corpus.

Both tokenizers cut the same bytes. Two tokens are linked where their byte ranges overlap; how many
documents link a pair says how well the tokens correspond, for example when embeddings are carried
from one vocabulary to another.

Counting all pairs takes more memory than a task has, so it works on runs. Tasks sort the pairs they
hold by the first tokenizer's id, deal them by that id's last digits and write them as compressed
runs. The task that gets an id's runs merges them from the smallest pair on with a heap, adds up
each pair and knows the id's best partners as soon as its last pair is past. Only pair counts travel
this way, so a pair that every document holds costs no more than a rare one.

On the way back each document needs the counts of its own pairs. The pairs most documents ask for are
few and are sent to all tasks; the rest meet their counts by id digits again.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.packing import SPLIT, WIDE_SPACE
from stockroom.llm.texts import SpanMemory, byte_class, exact_hashes, take_ragged, text_slices
from stockroom.llm.token_counts import byte_symbols, read_definition
from stockroom.session import cut_lineage, work_folder

#: Ids of the first tokenizer are dealt by this many last digits.
DIGITS = 1024

#: Pairs of a block in a compressed run, and pairs that a task gathers before it writes runs.
BLOCK, GATHERED = 1 << 16, 1 << 21

#: Pairs held by more than one in this many of all records are sent to every task.
COMMON = 1 << 17

#: Bits of an id in a pair's key.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1

SPACES = byte_class(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
CUTS = byte_class(lambda b: b in b" \n")

DOCUMENT_SCHEMA = "doc_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
RUN_SCHEMA = "digit int, pairs long, run binary"
SUM_SCHEMA = "doc_row long, n_best long, count_sum long"


@lru_cache(maxsize=1)
def _zstd() -> tuple:
    import zstandard

    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(*arrays: np.ndarray) -> bytes:
    """Compress sorted keys, kept as differences, and arrays beside them.

    The number of keys, the first and the last one stay readable in front.
    """
    keys = arrays[0]
    head = np.array([len(keys), *(keys[[0, -1]] if len(keys) else (0, 0))], np.int64)
    parts = [np.diff(keys, prepend=0), *arrays[1:]]
    return head.tobytes() + _zstd()[0].compress(b"".join(np.ascontiguousarray(p, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts))


def unpack(blob: bytes) -> list[np.ndarray]:
    n = int(np.frombuffer(blob, np.int64, 1)[0])
    if not n:
        return [np.zeros(0, np.int64)] * 3
    data = np.frombuffer(_zstd()[1].decompress(blob[24:]), np.uint8)
    arrays = [np.ascontiguousarray(part.reshape(8, n).T).view(np.int64).ravel() for part in data.reshape(-1, 8 * n)]
    return [np.cumsum(arrays[0]), *arrays[1:]]


class Aligner:
    """Links and groups of texts under two tokenizers, computed once per distinct word.

    No token of either tokenizer goes on from a sign into a space or a line feed after it, so a word
    with the white space before it is aligned apart from the rest of its text. Texts with white space
    outside ASCII are aligned whole.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        import json

        import sentencepiece
        import tiktoken

        spec = json.loads(definition)
        byte = {name: b for b, name in enumerate(byte_symbols())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.first = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_length = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, i in ranks.items():
            self.first_length[i] = len(word)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.second_length = np.array([len(b) for b in self.second_bytes], np.int64)
        self.space = self.second.piece_to_id("▁")
        self.odd = re.compile(WIDE_SPACE)
        self.memory = SpanMemory(250_000)
        self._forget()

    def _forget(self) -> None:
        self.links, self.start = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.numbers = np.zeros((0, 5), np.int64)  # tokens of each, groups, links, whether bytes differ
        self.groups: list[str] = []

    def align(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Links of all spans behind one another, each span's numbers, and its groups as text.

        A span starts with a space, which the second tokenizer adds by itself, or with a line feed.
        """
        texts = [s.decode() for s in spans]
        a_ids = [self.first.encode_ordinary(t) for t in texts]
        b_ids = self.second.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        b_ids = [[self.space] if t == " " else b if t[0] == " " else b[1:] for b, t in zip(b_ids, texts, strict=True)]
        names = self.second_bytes
        same = np.array([b"".join([names[i] for i in b]) == s for b, s in zip(b_ids, spans, strict=True)], bool)
        numbers = np.zeros((len(spans), 5), np.int64)
        numbers[:, 4] = ~same
        good = np.flatnonzero(same)
        a_count, b_count = (np.array([len(ids[i]) for i in good], np.int64) for ids in (a_ids, b_ids))
        a = np.array([x for i in good for x in a_ids[i]], np.int64)
        b = np.array([x for i in good for x in b_ids[i]], np.int64)
        a_end, b_end = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        # Between two neighbouring ends lie exactly one token of each side, and each pair that overlaps has one such range.
        ends = np.union1d(a_end, b_end)
        a_at, b_at = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        links = (a[a_at] << ID_BITS) | b[b_at]
        both = np.flatnonzero((a_end[a_at] == ends) & (b_end[b_at] == ends)) if len(ends) else np.zeros(0, np.int64)
        span_end = a_end[np.cumsum(a_count) - 1] if len(good) else a_end
        link_stop = np.searchsorted(ends, span_end, "right")
        group_stop = np.searchsorted(both, link_stop)
        numbers[good, 0], numbers[good, 1] = a_count, b_count
        numbers[good, 2], numbers[good, 3] = np.diff(group_stop, prepend=0), np.diff(link_stop, prepend=0)
        a_text, b_text = [list(map(str, x.tolist())) for x in (a, b)]
        a_stop, b_stop = (a_at[both] + 1).tolist(), (b_at[both] + 1).tolist()
        each = [f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in zip([0, *a_stop[:-1]], a_stop, [0, *b_stop[:-1]], b_stop, strict=True)]
        groups = [""] * len(spans)
        for i, g, h in zip(good.tolist(), [0, *group_stop[:-1].tolist()], group_stop.tolist(), strict=True):
            groups[i] = ";".join(each[g:h])
        return links, numbers, groups

    def _learn(self, spans: list[bytes], known: int) -> None:
        if not known:
            self._forget()
        if spans:
            links, numbers, groups = self.align(spans)
            self.start = np.concatenate([self.start, len(self.links) + np.cumsum(numbers[:, 3]) - numbers[:, 3]])
            self.links, self.numbers = np.concatenate([self.links, links]), np.concatenate([self.numbers, numbers])
            self.groups += groups

    def texts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """Each text's numbers, digest of its groups, distinct links and how often each occurs."""
        column = column.cast(pa.large_string()).fill_null("")
        spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())))
        for _, _, data, offsets in text_slices(spaced):
            raw = data.tobytes()
            odd = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in self.odd.finditer(raw)}
            cuts = np.zeros(len(data) + 1, bool)
            cuts[1:-1] = CUTS[data[1:]] & ~SPACES[data[:-1]]
            for i in odd:
                cuts[offsets[i] : offsets[i + 1]] = False
            cuts[offsets] = True
            edges = np.flatnonzero(cuts)
            starts, stops = edges[:-1], edges[1:]
            rows = np.searchsorted(starts, offsets)
            distinct, at, inverse = np.unique(exact_hashes(data, starts, stops), return_index=True, return_inverse=True)
            new = self.memory.unseen(distinct)
            self._learn([raw[starts[at[i]] : stops[at[i]]] for i in new], len(self.memory.place) - len(new))
            places = self.memory.places(distinct)[inverse]
            sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.numbers[places], axis=0)])
            numbers = sums[rows[1:]] - sums[rows[:-1]]
            counts = self.numbers[places, 3]
            links = take_ragged(self.links, self.start[places], counts)
            ends = np.concatenate([[0], np.cumsum(counts)])[rows]
            for i in range(len(offsets) - 1):
                if numbers[i, 4] or rows[i] == rows[i + 1]:
                    yield np.zeros(4, np.int64), "", links[:0], links[:0]
                    continue
                text = ";".join([self.groups[p] for p in places[rows[i] : rows[i + 1]].tolist()])
                pairs, often = np.unique(links[ends[i] : ends[i + 1]], return_counts=True)
                yield numbers[i, :4], hashlib.sha256(text.encode()).hexdigest(), pairs, often


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document with its numbers and its compressed distinct links."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            found = [(*numbers.tolist(), digest, pack(pairs, often)) for numbers, digest, pairs, often in aligner.texts(batch.column("text"))]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(kinds)]
            yield pa.record_batch([batch.column("doc_row"), batch.column("doc_id"), *columns], names=[c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")])

    rows = docs.select(F.monotonically_increasing_id().alias("doc_row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, DOCUMENT_SCHEMA)


def deal(keys: np.ndarray, *others: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Runs of sorted pair keys, one after another for every digit group of the first id."""
    digit = (keys >> ID_BITS) % DIGITS
    order = np.argsort(digit, kind="stable")
    edges = np.searchsorted(digit[order], np.arange(DIGITS + 1))
    for d in np.flatnonzero(np.diff(edges)).tolist():
        for start in range(edges[d], edges[d + 1], BLOCK):
            mine = order[start : min(start + BLOCK, edges[d + 1])]
            yield d, len(mine), pack(keys[mine], *(x[mine] for x in others))


def run_batch(runs: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in runs], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.binary()))], names=["digit", "pairs", "run"])


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, inverse, np.concatenate(counts))
    return distinct, total


def partial_counts(aligned: DataFrame) -> DataFrame:
    """Runs of how many of a task's documents hold each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        known = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            held += [unpack(x)[0] for x in batch.column("pairs").to_pylist()]
            if sum(map(len, held)) > GATHERED:
                known = add_up([known[0], *held], [known[1], *(np.ones(len(x), np.int64) for x in held)])
                held = []
                if len(known[0]) > GATHERED:
                    yield run_batch(list(deal(*known)))
                    known = known[0][:0], known[1][:0]
        if held or len(known[0]):
            known = add_up([known[0], *held], [known[1], *(np.ones(len(x), np.int64) for x in held)])
            yield run_batch(list(deal(*known)))

    return aligned.select("pairs").mapInArrow(run, RUN_SCHEMA)


def merge_runs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of one digit group from the smallest pair on; yields finished pairs with their sums.

    A heap holds the runs still closed by their first pair. Those that overlap the first of them are
    unpacked and added up a few at a time.
    """
    closed = [(*np.frombuffer(blob, np.int64, 3)[1:].tolist(), i) for i, blob in enumerate(runs)]
    heapq.heapify(closed)
    keys = counts = np.zeros(0, np.int64)
    while closed:
        _, reach, i = heapq.heappop(closed)
        taken = [i]
        while closed and closed[0][0] <= reach:
            taken.append(heapq.heappop(closed)[2])
        for start in range(0, len(taken), 64):
            parts = [unpack(runs[i]) for i in taken[start : start + 64]]
            keys, counts = add_up([keys, *(p[0] for p in parts)], [counts, *(p[1] for p in parts)])
        # What lies before the next run's first pair is final.
        final = int(np.searchsorted(keys, closed[0][0])) if closed else len(keys)
        yield keys[:final], counts[:final]
        keys, counts = keys[final:], counts[final:]


def total_counts(partial: DataFrame) -> DataFrame:
    """Runs of all pairs with their document counts, and whether a count is its first id's highest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, runs = None, []
        for batch in batches:
            for d, blob in zip(batch.column("digit").to_pylist(), batch.column("run").to_pylist(), strict=True):
                if d != digit and runs:
                    yield from finish(digit, runs)
                    runs = []
                digit = d
                runs.append(blob)
        if runs:
            yield from finish(digit, runs)

    def finish(digit: int, runs: list[bytes]) -> Iterator[pa.RecordBatch]:
        open_keys, open_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for keys, counts in merge_runs(runs):
            open_keys, open_counts = np.concatenate([open_keys, keys]), np.concatenate([open_counts, counts])
            if len(open_keys):  # the last id may go on
                done = int(np.searchsorted(open_keys, open_keys[-1] & ~ID_MASK))
                yield from rate(digit, open_keys[:done], open_counts[:done])
                open_keys, open_counts = open_keys[done:], open_counts[done:]
        yield from rate(digit, open_keys, open_counts)

    def rate(digit: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys):
            first = np.flatnonzero(np.diff(keys >> ID_BITS, prepend=-1))
            most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys))))
            yield run_batch([(digit, int(counts.sum()), pack(keys, counts, (counts == most).astype(np.int64)))])

    return partial.repartition("digit").sortWithinPartitions("digit").mapInArrow(run, RUN_SCHEMA)


def common_pairs(totals: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that hold more than their share of all records, at most ``COMMON`` of them."""
    least = (totals.agg(F.sum("pairs")).first()[0] or 0) // COMMON

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("run").to_pylist():
                keys, counts, best = unpack(blob)
                some = counts > least
                yield pa.record_batch([pa.array(x[some]) for x in (keys, counts, best)], names=["key", "count", "best"])

    found = totals.select("run").mapInArrow(run, "key long, count long, best long").toArrow().sort_by("key")
    return tuple(found.column(c).to_numpy() for c in ("key", "count", "best"))


def look_up(keys: np.ndarray, counts: np.ndarray, best: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each pair is among sorted ``keys``, its count and whether it is a best one; else zeros."""
    if not len(keys):
        return np.zeros(len(asked), bool), np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    known = keys[at] == asked
    return known, np.where(known, counts[at], 0), np.where(known, best[at], 0)


def sum_batch(rows: np.ndarray, best: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    """Sums by document of what several pairs contribute."""
    distinct, inverse = np.unique(rows, return_inverse=True)
    sums = np.zeros((2, len(distinct)), np.int64)
    np.add.at(sums[0], inverse, best)
    np.add.at(sums[1], inverse, total)
    return pa.record_batch([pa.array(distinct), pa.array(sums[0]), pa.array(sums[1])], names=["doc_row", "n_best", "count_sum"])


def _document_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [unpack(x)[:2] for x in batch.column("pairs").to_pylist()]
    keys, often = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in (0, 1))
    return keys, often, np.repeat(batch.column("doc_row").to_numpy(), [len(p[0]) for p in parts])


def contributions(aligned: DataFrame, totals: DataFrame) -> DataFrame:
    """What pairs contribute to each document: links to best partners, and the sum of counts."""
    shared = aligned.sparkSession.sparkContext.broadcast(common_pairs(totals))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, often, rows = _document_pairs(batch)
            known, count, best = look_up(*shared.value, keys)
            yield sum_batch(rows[known], (best * often)[known], (count * often)[known])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, often, rows = _document_pairs(batch)
            known, _, _ = look_up(*shared.value, keys)
            held.append((keys[~known], often[~known], rows[~known]))
            size += len(held[-1][0])
            if size > GATHERED:
                yield run_batch(list(sort_and_deal(held)))
                held, size = [], 0
        if size:
            yield run_batch(list(sort_and_deal(held)))

    def sort_and_deal(held: list[tuple]) -> Iterator[tuple[int, int, bytes]]:
        keys, often, rows = (np.concatenate([h[i] for h in held]) for i in range(3))
        order = np.argsort(keys, kind="stable")
        return deal(keys[order], often[order], rows[order])

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digit, known = None, []
        for batch in batches:
            for d, asked, blob in zip(*(batch.column(c).to_pylist() for c in ("digit", "asked", "run")), strict=True):
                if d != digit:
                    digit, known = d, []
                if not asked:
                    known.append(unpack(blob))
                    continue
                if len(known) > 1:
                    known = [tuple(np.concatenate([k[i] for k in known]) for i in range(3))]
                    order = np.argsort(known[0][0])
                    known = [tuple(x[order] for x in known[0])]
                keys, often, rows = unpack(blob)
                _, count, best = look_up(*known[0], keys)
                yield sum_batch(rows, best * often, count * often)

    asked = aligned.select("doc_row", "pairs").mapInArrow(rare, RUN_SCHEMA).withColumn("asked", F.lit(True))
    both = totals.withColumn("asked", F.lit(False)).unionByName(asked)
    by_digit = both.repartition("digit").sortWithinPartitions("digit", "asked").select("digit", "asked", "run").mapInArrow(far, SUM_SCHEMA)
    return aligned.select("doc_row", "pairs").mapInArrow(near, SUM_SCHEMA).unionByName(by_digit)


def align_documents(docs: DataFrame, bytes_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Align both tokenizers' tokens in every text, with corpus-wide counts of the linked pairs.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The tokenizers are the paths of a
    byte-level BPE definition and of a sentence-piece model on the driver's machine, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``. Null and
    empty texts, and texts that a tokenizer doesn't give back byte by byte, have no tokens: zeros and an
    empty digest. Repeated rows are documents of their own.

    Returns doc_id, tokens of each, groups (ranges between common token ends), links, links to a best
    partner, the sum of all links' document counts, and a digest of the groups.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    definition = read_definition(bytes_tokenizer or os.path.join(folder, "byte_bpe_50k.json"))
    spark = docs.sparkSession
    path = f"{work_folder(spark, 'alignment')}/documents"
    align_texts(docs, definition, model).write.parquet(path)
    aligned = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    totals = cut_lineage(total_counts(partial_counts(aligned)))
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    own = aligned.select("doc_row", F.struct("doc_id", *numbers, "groups_sha256").alias("own"), *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")))
    added = contributions(aligned, totals).select("doc_row", F.lit(None).cast(own.schema["own"].dataType).alias("own"), "n_best", "count_sum")
    whole = own.unionByName(added).groupBy("doc_row").agg(F.first("own", ignorenulls=True).alias("own"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return whole.select("own.doc_id", *(f"own.{c}" for c in numbers), "n_best", "count_sum", "own.groups_sha256")
