"""Pack tokenized documents into training sequences by the sum-of-squares rule.

Every document becomes its token ids plus an end id. Only documents longer than a sequence are
cut, into full sequences plus one shorter first piece. The pieces that do not fill a sequence are
placed one by one: each goes where the sum, over all residual gaps, of the squared number of open
sequences with that gap becomes smallest. This keeps many different gaps on offer, so that later
pieces find an exact fit.

Tokenizing runs where the documents lie; only piece lengths are shuffled. Pieces are packed in
groups of bounded size. The pieces of sequences left open are then dealt anew and placed once more,
longest first, each into the tightest gap.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.texts import NOT_SPACE, SMALL_SLICE_BYTES, SpanMemory, byte_class, exact_hashes, find_words, take_ragged, text_slices
from stockroom.llm.token_counts import byte_symbols, read_definition
from stockroom.session import cut_lineage

#: Split rule of byte-level vocabularies: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: UTF-8 of white space outside ASCII, whose neighbours are not tokenized apart from each other.
WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"

#: Signs that never belong to the token of a letter or digit before them.
BREAK, PLAIN = byte_class(lambda b: b in b",.;:!?)"), byte_class(lambda b: chr(b).isalnum() and b < 128)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class IdEncoder:
    """Token ids of texts under a byte-level tokenizer definition.

    A word with the white space before it is tokenized independently of the rest of the text, so
    each worker encodes a distinct one once. Texts with white space outside ASCII or with the
    spelling of a special token go to the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        byte = {name: b for b, name in enumerate(byte_symbols())}
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {word: i for word, i in ranks.items() if i not in special.values()}
        self.whole = Tokenizer.from_str(definition)
        self.mark = "<|span|>"
        self.mark_id = max([*ranks.values(), *special.values()]) + 1
        self.fast = tiktoken.Encoding("spans", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={self.mark: self.mark_id})
        self.odd = re.compile(b"|".join([WIDE_SPACE, re.escape(self.mark.encode()), *(re.escape(x.encode()) for x in special)]))
        self.memory = SpanMemory()
        self._forget()

    def _forget(self) -> None:
        self.ids, self.first, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, spans: list[bytes], known: int) -> None:
        if not known:
            self._forget()
        if not spans:
            return
        text = self.mark.join(x.decode() for x in spans) + self.mark
        ids = np.asarray(self.fast.encode_to_numpy(text, allowed_special={self.mark}), np.uint32)
        ends = np.flatnonzero(ids == self.mark_id)
        first = np.concatenate([[0], ends[:-1] + 1])
        self.first = np.concatenate([self.first, first + len(self.ids)])
        self.length = np.concatenate([self.length, ends - first])
        self.ids = np.concatenate([self.ids, ids])

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for _, _, data, offsets in text_slices(column, SMALL_SLICE_BYTES):
            raw = data.tobytes()
            odd = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in self.odd.finditer(raw)}
            _, stops, _ = find_words(data, offsets, NOT_SPACE)
            # Spans: each word with the white space before it, white space that ends a text, and
            # whatever follows a letter or digit from a stop or comma on.
            breaks = np.flatnonzero(BREAK[data[1:]] & PLAIN[data[:-1]]) + 1
            cuts = np.zeros(len(data) + 1, bool)
            cuts[stops] = cuts[breaks] = cuts[offsets[1:]] = True
            cuts[0] = False
            stops = np.flatnonzero(cuts)
            starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
            rows = np.searchsorted(starts, offsets)
            if len(odd):
                row = np.searchsorted(offsets, starts, "right") - 1
                starts, stops = np.where(np.isin(row, list(odd)), 0, starts), np.where(np.isin(row, list(odd)), 0, stops)
            distinct, at, inverse = np.unique(exact_hashes(data, starts, stops), return_index=True, return_inverse=True)
            new = self.memory.unseen(distinct)
            self._learn([raw[starts[at[i]] : stops[at[i]]] for i in new], len(self.memory.place) - len(new))
            places = self.memory.places(distinct)[inverse]
            lengths = self.length[places]
            ids = take_ragged(self.ids, self.first[places], lengths)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            for i in range(len(offsets) - 1):
                if i in odd:
                    text = raw[offsets[i] : offsets[i + 1]].decode()
                    yield np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[ends[rows[i]] : ends[rows[i + 1]]]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> IdEncoder:
    return IdEncoder(definition)


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after one that may be shorter."""
    first = len(ids) % capacity or capacity
    return [(0, min(first, len(ids))), *((s, capacity) for s in range(first, len(ids), capacity))]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``capacity`` ids.

    A null text counts as empty and yields one piece with just the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            out: list[tuple[int, int, int, int, int]] = []
            end = np.array([end_id], "<u4")
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(batch.column("text")), strict=True):
                ids = np.concatenate([ids.astype("<u4"), end])
                out += [(doc_id, k, s, n, zlib.crc32(ids[s : s + n])) for k, (s, n) in enumerate(cut(ids, capacity))]
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def place(lengths: np.ndarray, capacity: int, tightest: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place items one by one; returns each item's bin and offset, and every bin's fill.

    Longer items come first, since they have fewer places to go; equal ones keep their order.
    ``count[g]`` open bins have ``g`` free. Moving a bin from gap g to gap g - n changes the sum of
    squares by 2 * (count[g - n] - count[g] + 1); full bins and unused ones don't count in it. Ties
    go to the smallest gap. With ``tightest`` the smallest gap always wins.
    """
    order = np.argsort(-lengths, kind="stable")
    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    fill: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    far = np.iinfo(np.int64).max
    for i in order.tolist():
        n = int(lengths[i])
        if tightest:
            fits = count[n:] > 0
            fits[-1] = True
            gap = n + int(fits.argmax())
        else:
            change = np.where(count[n:] > 0, 2 * (count[: capacity + 1 - n] - count[n:] + 1), far)
            change[0] = 1 - 2 * count[n] if count[n] else far
            change[-1] = 2 * count[capacity - n] + 1 if n < capacity else 0
            gap = n + int(change.argmin())
        if gap == capacity:
            b = len(fill)
            fill.append(0)
        else:
            b = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = b, fill[b]
        fill[b] += n
        if gap > n:
            open_bins[gap - n].append(b)
            count[gap - n] += 1
    return bins, offsets, np.array(fill, np.int64)


PACKED = ["sequence_id", "offset"]


def _pack_groups(pieces: DataFrame, capacity: int, group_rows: int, tightest: bool) -> DataFrame:
    """Place pieces in evenly dealt groups; adds sequence_id, offset and whether it is full."""
    groups = max(1, -(-pieces.count() // group_rows))
    kind = 2 if tightest else 1

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece", "start", "ids_crc32"], ignore_index=True)
        bins, offsets, fill = place(part["length"].to_numpy(), capacity, tightest)
        ids = ((part["pack_group"].to_numpy() << 32) + bins) * 4 + kind
        return part.drop(columns="pack_group").assign(sequence_id=ids, offset=offsets, full=fill[bins] == capacity)

    dealt = pieces.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return cut_lineage(dealt.groupBy("pack_group").applyInPandas(run, f"{PIECE_SCHEMA}, sequence_id long, offset long, full boolean"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2, group_rows: int = 50_000) -> DataFrame:
    """One row per piece of a document, with its sequence and its place in it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    byte-level BPE definition, by default ``byte_bpe_50k.json`` in the folder named by
    ``TOKENIZER_DIR``. A null or empty text is a piece with just the end id. Repeated rows are packed
    once each. ``group_rows`` bounds what one task packs.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_lineage(token_pieces(docs, path, capacity, end_id))
    columns = [*pieces.columns, *PACKED]
    full = pieces.where(F.col("length") == capacity).select("*", (F.monotonically_increasing_id() * 4).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    first = _pack_groups(pieces.where(F.col("length") < capacity), capacity, group_rows, tightest=False)
    again = _pack_groups(first.where(~F.col("full")).select(pieces.columns), capacity, group_rows, tightest=True)
    return full.select(columns).unionByName(first.where("full").select(columns)).unionByName(again.select(columns))
