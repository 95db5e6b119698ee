"""Exact token counts of documents by rank-synchronous merging of whole word batches.

A byte-pair tokenizer merges, within each pre-token, the adjacent pair of lowest rank until none
is left. Here the pre-tokens of a batch lie behind one another in one array of symbol ids. Each
step finds the lowest-rank pair of every pre-token and applies all of them at once; what survives
is the token count. Pre-tokens never cross white space, so a document's count is the sum over its
words, and each worker merges a distinct word only once.

Null texts count as empty and have no tokens. Repeated rows each get their own result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.texts import SpanMemory, exact_hashes, find_words, text_slices

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in shown}
    rest = (b for b in range(256) if b not in names)
    names.update({b: chr(256 + i) for i, b in enumerate(rest)})
    return [names[b] for b in range(256)]


class MergeTable:
    """Merges of a byte-pair vocabulary whose symbols mark the end of a word by a suffix."""

    def __init__(self, model: dict) -> None:
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = max(vocab.values()) + 1
        code = left * self.size + right
        order = np.argsort(code, kind="stable")
        self.codes, self.ranks, self.merged = code[order], order, merged
        names = byte_symbols()
        self.inner = np.array([vocab[x] for x in names], np.int64)
        self.final = np.array([vocab[x + suffix] for x in names], np.int64)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        symbols[np.cumsum(lengths) - 1] = self.final[data[np.cumsum(lengths) - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        none = len(self.ranks)
        # rank[i] is that of the pair (i, i + 1); the last symbol of a word starts no pair.
        rank = np.full(len(symbols), none)
        stale = np.flatnonzero(word[:-1] == word[1:])
        while len(symbols):
            code = symbols[stale] * self.size + symbols[stale + 1]
            at = np.minimum(np.searchsorted(self.codes, code), none - 1)
            rank[stale] = np.where(self.codes[at] == code, self.ranks[at], none)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, first)
            active = np.repeat(lowest, np.diff(np.append(first, len(word))))
            hit = np.flatnonzero((rank == active) & (rank < none))
            # In a run like "aaa" the pair occurs at overlapping places: take every other one.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            counts -= np.bincount(word[hit], minlength=len(counts))
            symbols[hit] = self.merged[rank[hit]]
            fresh = np.zeros(len(symbols), bool)
            fresh[hit] = True
            fresh[np.maximum(hit - 1, 0)] = True
            # The right half of a merged pair goes, and so do words without a further merge.
            keep = active < none
            keep[hit + 1] = False
            last = np.append(word[1:] != word[:-1], True)
            last[hit] = last[hit + 1]
            rank[hit] = none
            symbols, word, rank, fresh, last = symbols[keep], word[keep], rank[keep], fresh[keep], last[keep]
            # A pair before a merged one is stale too; its left symbol may itself be a merged one.
            fresh[:-1] |= fresh[1:]
            rank[last] = none
            stale = np.flatnonzero(fresh & ~last)
        return counts


class WordCounter:
    """Token counts of white-space separated words under one tokenizer file."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.table = MergeTable(spec["model"])
        self.normalizer = Tokenizer.from_str(definition).normalizer
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.memory, self.counts = SpanMemory(), np.zeros(0, np.int32)

    def fresh(self, words: list[bytes]) -> np.ndarray:
        """Counts of words not met before."""
        pieces: dict[str, int] = {}
        owner: list[int] = []
        piece: list[int] = []
        total = np.zeros(len(words), np.int64)
        for i, raw in enumerate(words):
            if raw.isascii() and b"|>" not in raw:
                parts = [raw.decode().lower()]
            else:
                text = raw.decode()
                if b"|>" not in raw and max(text) < "\u0300":  # no combining marks: already composed
                    parts = [text.lower()]
                else:
                    total[i] = len(self.special.findall(text))
                    parts = [self.normalizer.normalize_str(x) for x in self.special.split(text) if x]
            for part in parts:
                for x in (part,) if part.isalpha() else self.pattern.findall(part):
                    owner.append(i)
                    piece.append(pieces.setdefault(x, len(pieces)))
        if pieces:
            total += np.bincount(owner, self.table.count([x.encode() for x in pieces])[piece], len(words)).astype(np.int64)
        return total

    def texts(self, column: pa.Array) -> np.ndarray:
        """Token count of each text of a column."""
        out = np.zeros(len(column), np.int64)
        for first, last, data, offsets in text_slices(column):
            starts, stops, rows = find_words(data, offsets)
            if not len(starts):
                continue
            distinct, at, inverse = np.unique(exact_hashes(data, starts, stops), return_index=True, return_inverse=True)
            new = self.memory.unseen(distinct)
            known = len(self.memory.place) - len(new)
            raw = data.tobytes()
            found = self.fresh([raw[starts[at[i]] : stops[at[i]]] for i in new])
            self.counts = np.concatenate([self.counts[:known], found.astype(np.int32)])
            each = self.counts[self.memory.places(distinct)][inverse]
            sums = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
            out[first:last] = sums[rows[1:]] - sums[rows[:-1]]
        return out


@lru_cache(maxsize=2)
def _counter(definition: str) -> WordCounter:
    return WordCounter(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of
    a byte-level BPE definition with end-of-word symbols on the driver's machine, by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            text = batch.column("text")
            n_tokens = counter.texts(text)
            n_bytes = pa.compute.fill_null(pa.compute.binary_length(text), 0).cast(pa.int64())
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
