"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become arrays of lower-cased code points in which every other sign than a letter is a space.
One- to three-letter n-grams are hashed into a fixed number of buckets. Training counts buckets per
language over all labelled documents. Scoring broadcasts the small matrix of log probabilities and
adds up its rows for the n-grams of a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.texts import text_slices

BUCKETS = 1 << 15
#: Languages beyond this number would make the broadcast matrix too large.
MOST_LANGUAGES = 500
UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it isn't a letter."""
    codes = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter codes of a run of texts and each text's offsets in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return letter_codes()[points], starts[offsets]


def ngrams(codes: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to 3: the bucket at each position, or -1 where no n-gram of one text starts.

    N-grams hold a letter at least and never reach into the next text.
    """
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    key = codes.astype(np.uint64)
    letter = codes > 0
    for n in (1, 2, 3):
        if n > 1:
            later = np.zeros_like(key)
            later[: 1 - n] = codes[n - 1 :]
            key = key * np.uint64(0x1F123BB5) + later
            letter = letter | (later > 0)
        mixed = (key + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield np.where(letter & (left >= n), ((mixed >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64), -1), left


def train(docs: DataFrame, buckets: int = BUCKETS) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities (bucket x language, priors in the last row).

    ``docs`` needs ``text`` and ``lang``; rows without either don't count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in text_slices(batch.column("text")):
                codes, at = letters(data, offsets)
                names, index = np.unique(langs[first:last].astype(str), return_inverse=True)
                row = np.repeat(index, np.diff(at))
                counts = np.zeros(len(names) * buckets, np.int64)
                for bucket, _ in ngrams(codes, at, buckets):
                    ok = bucket >= 0
                    counts += np.bincount(row[ok] * buckets + bucket[ok], minlength=len(counts))
                for i, name in enumerate(names):
                    total = totals.setdefault(str(name), np.zeros(buckets + 1, np.int64))
                    total[:buckets] += counts[i * buckets : (i + 1) * buckets]
                    total[buckets] += int((index == i).sum())
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    summed = known.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    langs = [r["lang"] for r in known.select("lang").distinct().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()]
    if len(langs) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in the training labels")
    counts = np.zeros((buckets + 1, len(langs)))
    place = {x: i for i, x in enumerate(langs)}
    found = summed.toArrow().to_pandas()
    np.add.at(counts, (found["bucket"].to_numpy(), found["lang"].map(place).to_numpy(np.int64)), found["n"].to_numpy())
    grams = counts[:buckets] + 0.5
    return langs, np.vstack([np.log(grams / grams.sum(axis=0)), np.log((counts[buckets:] + 1) / (counts[buckets].sum() + len(langs)))]).astype(np.float32)


def score_texts(column: pa.Array, langs: list[str], model: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its share of the probability."""
    buckets = len(model) - 1
    sums = np.zeros((len(column), len(langs)))
    has_letter = np.zeros(len(column), bool)
    for first, last, data, offsets in text_slices(column):
        codes, at = letters(data, offsets)
        filled = np.flatnonzero(np.diff(at))
        if not len(filled):
            continue
        has_letter[first + filled] = np.maximum.reduceat(codes, at[filled]) > 0
        for bucket, _ in ngrams(codes, at, buckets):
            # The row of priors stands in for places without an n-gram, with weight 0.
            weight = np.where(bucket < 0, 0, 1).astype(np.float32)
            for k in range(len(langs)):
                sums[first + filled, k] += np.add.reduceat((model[:, k][bucket] * weight).astype(np.float64), at[filled])
    sums += model[buckets]
    if not langs:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    best = sums.argmax(axis=1)
    share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    return [langs[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)], np.where(has_letter, share, 0.0)


def predict(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Language of every text; ``und`` with score 0 where a text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast((langs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = score_texts(batch.column("text"), *shared.value)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labels outside fold 0 of 5 and predict every document's language."""
    langs, model = train(docs.where(fold(5) != 0))
    return predict(docs, langs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
