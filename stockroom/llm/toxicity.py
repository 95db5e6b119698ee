"""Toxicity scores from weighted finite-state patterns over clauses.

Five small transducers read a clause word by word. The insult transducer carries weighted word
beginnings learned from labelled documents; the others know threats, targets (whom it is aimed at),
negation and reported speech. Composed, they tag every insult or threat with what surrounds it. A
document's score is a logistic function of the weights it gathered under each tag, so that the
labels decide how much a negated or reported insult counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from stockroom.llm.language_id import fold
from stockroom.llm.texts import SMALL_SLICE_BYTES, byte_class, find_words, hash_words, prefix_hashes, span_hashes, text_slices

#: Labelled documents that the patterns and their weights are learned from, at most.
LABELLED = 20_000
#: Patterns kept, strongest first.
PATTERNS = 20_000
#: Bytes of a word that a pattern compares; 0 is the whole word.
BEGINNINGS = (4, 5, 6, 8, 0)
#: Words after which negation ends.
NEGATION_REACH = 3

#: Words of the grammar in English, French, German and Spanish.
THREATS = "kill hurt destroy burn stab shoot tuer frapper brûler töten umbringen schlagen matar golpear quemar"
TARGETS = "you your yourself he she they him her them tu toi vous ton du dich dir ihr sie tú ti usted ustedes"
NEGATIONS = "not never no isn't aren't ne pas jamais nicht nie kein nunca jamás"
REPORTS = "said says wrote called quoted dit disait sagte schrieb dijo escribió"

WORD_BYTES = byte_class(lambda b: b >= 0x80 or chr(b).isalnum() or b == 0x27)
CLAUSE_ENDS = byte_class(lambda b: b in b".!?;:\n")
TAGS = ("plain", "aimed", "negated", "reported", "threat")
FEATURES = [*TAGS, "strongest", "count", "share"]


def word_list(words: str) -> np.ndarray:
    """Sorted hashes of space-separated words."""
    data = np.frombuffer(words.encode(), np.uint8)
    starts, stops, _ = find_words(data, np.array([0, len(data)]))
    return np.sort(hash_words(data, starts, stops))


def contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values a sorted table holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def beginnings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[np.ndarray]:
    """For each pattern length the hash of every word's beginning (0 for shorter words)."""
    sums = prefix_hashes(data)
    for i, n in enumerate(BEGINNINGS):
        ends = np.minimum(starts + n, stops) if n else stops
        hashes = span_hashes(sums, starts, ends) + np.uint64(i)
        yield np.where(stops - starts > n, hashes, np.uint64(0)) if n else hashes


def clause_events(insult: np.ndarray, kinds: dict[str, np.ndarray]) -> Iterator[tuple[str, float]]:
    """Run the composed transducers over one clause; yields the tag and weight of each match."""
    negated, reported = 0, False
    aimed = bool(kinds["target"].any())
    for i, weight in enumerate(insult.tolist()):
        if kinds["report"][i]:
            reported = True
        if kinds["negation"][i]:
            negated = NEGATION_REACH
            continue
        tag = "reported" if reported else "negated" if negated else "aimed" if aimed else "plain"
        if weight > 0:
            yield tag, weight
        elif kinds["threat"][i] and aimed:
            yield ("threat" if tag == "aimed" else tag), 1.0
        negated = max(0, negated - 1)


@dataclass
class Grammar:
    """Learned insult patterns (sorted hashes and weights) beside the fixed word lists."""

    patterns: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """One row of ``FEATURES`` per text."""
        lists = {"threat": word_list(THREATS), "target": word_list(TARGETS), "negation": word_list(NEGATIONS), "report": word_list(REPORTS)}
        out = np.zeros((len(column), len(FEATURES)))
        for first, last, data, offsets in text_slices(column, SMALL_SLICE_BYTES):
            starts, stops, rows = find_words(data, offsets, WORD_BYTES)
            if not len(starts):
                continue
            insult = np.zeros(len(starts))
            for hashes in beginnings(data, starts, stops):
                if len(self.patterns):
                    at = np.minimum(np.searchsorted(self.patterns, hashes), len(self.patterns) - 1)
                    insult = np.maximum(insult, np.where(self.patterns[at] == hashes, self.weights[at], 0.0))
            words = hash_words(data, starts, stops)
            threat = contains(lists["threat"], words)
            matches = np.flatnonzero((insult > 0) | threat)
            breaks = np.union1d(np.flatnonzero(CLAUSE_ENDS[data]), offsets)
            clause = np.searchsorted(breaks, starts, "right")
            borders = np.searchsorted(clause, np.unique(clause[matches]))
            for a in borders.tolist():
                b = int(np.searchsorted(clause, clause[a], "right"))
                kinds = {k: contains(v, words[a:b]) for k, v in lists.items()}
                row = out[first + int(np.searchsorted(rows, a, "right")) - 1]
                for tag, weight in clause_events(insult[a:b], kinds):
                    row[TAGS.index(tag)] += weight
                    row[5] = max(row[5], weight)
                    row[6] += 1
            out[first:last, 7] = out[first:last, 6] / np.maximum(np.diff(rows), 1)
        out[:, :5] = np.log1p(out[:, :5])
        out[:, 6] = np.log1p(out[:, 6])
        out[:, 7] = np.minimum(out[:, 7] * 20, 2)
        return out


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Word beginnings that toxic documents have far more often than others.

    Each distinct text counts once. A pattern's weight is the logarithm of the ratio of its shares
    among toxic and other documents, less its standard error; patterns below 1 are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            for first, _, data, offsets in text_slices(batch.column("text"), SMALL_SLICE_BYTES):
                starts, stops, rows = find_words(data, offsets, WORD_BYTES)
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
                found = []
                for hashes in beginnings(data, starts, stops):
                    both = np.unique(np.array([row, hashes.view(np.int64)]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
                    found.append(both[:, both[1] != 0])
                doc, pattern = np.concatenate(found, axis=1)
                distinct, inverse = np.unique(pattern, return_inverse=True)
                bad = np.bincount(inverse, toxic[first + doc], len(distinct)).astype(np.int64)
                yield pa.record_batch([pa.array(distinct), pa.array(bad), pa.array(np.bincount(inverse, minlength=len(distinct)) - bad)], names=["pattern", "bad", "good"])

    labelled = labelled.dropDuplicates(["text"])
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = labelled.mapInArrow(run, "pattern long, bad long, good long").groupBy("pattern").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / (totals.get(1, 0) + 1)) - F.log(good / (totals.get(0, 0) + 1)) - 1.5 * F.sqrt(1 / bad + 1 / good)
    kept = counts.where("bad >= 3").select("pattern", weight.alias("weight")).where("weight >= 1")
    kept = kept.orderBy(F.desc("weight"), "pattern").limit(PATTERNS).toArrow().to_pandas()
    hashes = kept["pattern"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Grammar(hashes[order], kept["weight"].to_numpy(float)[order])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and intercept of a logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        move = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame) -> tuple[Grammar, np.ndarray]:
    """Learn patterns and weights from at most ``LABELLED`` labelled documents, chosen by id hash."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    grammar = learn_grammar(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = grammar.features(batch.column("text"))
            yield pa.record_batch([*(pa.array(c) for c in x.T), batch.column("toxic").cast(pa.float64())], names=[*FEATURES, "toxic"])

    schema = ", ".join(f"{c} double" for c in [*FEATURES, "toxic"])
    found = rows.mapInArrow(run, schema).toArrow().to_pandas()
    return grammar, fit_logistic(found[FEATURES].to_numpy(float), found["toxic"].to_numpy(float))


def score_documents(docs: DataFrame, grammar: Grammar, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """Add each text's toxicity from 0 to 1 as ``score``, and ``predicted``: whether it is toxic.

    A null or empty text has the score of one without matches. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((grammar, weights))
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, w = shared.value
        for batch in batches:
            z = rules.features(batch.column("text")) @ w[:-1] + w[-1]
            score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            names = [*batch.schema.names, "score", "predicted"]
            yield pa.record_batch([*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from the labels outside fold 2 of 4 and score every document."""
    grammar, weights = train(docs.where(fold(4) != 2), labels.where(fold(4) != 2))
    scored = score_documents(docs.select("doc_id", "text"), grammar, weights, threshold)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")
