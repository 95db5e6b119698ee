"""Find credentials in texts and drop false alarms with a random forest.

A broad pattern proposes long strings with digits and values assigned to telling names. Each
candidate is described by its length, its character transitions, the share of it that ordinary words
cover, whether it is part of a path, and the words beside it. A random forest trained on labelled
findings decides. Where no reviewed findings are given, those of the texts themselves whose form
leaves no doubt serve as labels.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.class_model import count_words, frequent_words
from stockroom.llm.texts import find_words, hash_words
from stockroom.session import cut_lineage

#: Ordinary words, the most frequent of all texts, whose cover of a candidate is measured.
ORDINARY_WORDS = 20_000
#: Labelled findings per class that the forest is fitted on, at most.
LABELLED = 5_000

SECRET_NAMES = "password passwd pwd secret token api_key apikey access_key accesskey auth credential private_key privatekey"
HARMLESS_NAMES = "sha sha1 sha256 md5 commit digest checksum isbn uuid version example card phone"

#: A value given to a telling name, quoted or up to the next white space, whatever signs it has.
TOLD = re.compile(
    r"(?i:(?P<name>password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth)(?:s|[_-][a-z0-9_-]{0,30}|[0-9]{1,3})?)"
    r"[\"']?\s{0,2}[=:]\s{0,2}(?:\"(?P<double>[^\"\n]{8,})\"|'(?P<single>[^'\n]{8,})'|(?P<plain>[^\s\"'`<>]{8,}))"
)
CANDIDATE = re.compile(
    r"(?P<name>[A-Za-z_\-]{3,30})[\"']?\s{0,2}[=:]\s{0,2}[\"']?(?P<value>[A-Za-z0-9_+/=.\-]{8,})"
    r"|(?<![A-Za-z0-9_+/=.\-])(?P<bare>(?=[A-Za-z_+/=.\-]*[0-9])[A-Za-z0-9_+/=.\-]{16,})"
)
#: Forms that are certain: keys of known issuers, and hexadecimal values of telling names.
ISSUED = re.compile(r"(AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{20,}")
HEX = re.compile(r"[0-9a-f]{16,}")
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|x{4}|(.)\1{5}")

FEATURES = ["length", "transitions", "digits", "upper", "entropy", "covered", "path", "named", "harmless", "near"]
FINDING = f"doc_id long, text_key long, start long, length_chars long, secret_sha256 string, certain int, {', '.join(f'{x} double' for x in FEATURES)}"


def kinds(value: str) -> str:
    """Each character's kind: digit, upper, lower or other."""
    return "".join("d" if c.isdigit() else "U" if c.isupper() else "l" if c.islower() else "-" for c in value)


def covered(value: str, ordinary: np.ndarray) -> float:
    """Share of the characters that lie in ordinary words of three letters or more."""
    parts = [p.encode() for p in re.findall(r"[A-Za-z]{3,}", value)]
    if not parts or not len(ordinary):
        return 0.0
    data = np.frombuffer(b" ".join(parts), np.uint8)
    starts, stops, _ = find_words(data, np.array([0, len(data)]))
    hashes = hash_words(data, starts, stops)
    known = ordinary[np.minimum(np.searchsorted(ordinary, hashes), len(ordinary) - 1)] == hashes
    return float((stops - starts)[known].sum() / len(value))


def is_telling(name: str) -> bool:
    """Whether a name, or a part of it such as in ``db_password``, announces a secret."""
    low = name.lower().replace("-", "_")
    return low in SECRET_NAMES.split() or bool(set(low.split("_")) & set(SECRET_NAMES.split()))


def certainty(value: str, name: str, beside: set[str] = frozenset()) -> int:
    """1 for a sure secret, 0 for a sure false alarm, -1 where only the forest can tell.

    ``beside`` holds the words around the value; a hexadecimal value next to, say, "commit" is a digest.
    """
    harmless = set(HARMLESS_NAMES.split())
    if PLACEHOLDER.search(value) or not re.search(r"[A-Za-z]", value) or name.lower() in harmless:
        return 0
    if ISSUED.fullmatch(value):
        return 1
    if value.startswith(("http", "www.", "/")) or HEX.fullmatch(value) and not is_telling(name) and beside & harmless:
        return 0
    digits = re.search(r"\d", value)
    if is_telling(name):
        return 1 if digits else -1
    return -1 if digits else 0


def spans_in(text: str) -> list[tuple[int, str, str]]:
    """Start, value and name of every candidate, in order; values given to telling names come whole."""
    told = []
    for m in TOLD.finditer(text):
        group = next(g for g in ("double", "single", "plain") if m[g])
        value = m[group] if group != "plain" else m[group].rstrip(".,;:)]}")
        if value:
            told.append((m.start(group), value, m["name"]))
    out, ahead = [], 0
    for m in CANDIDATE.finditer(text):
        group = "value" if m["value"] else "bare"
        value, at = m[group].rstrip(".-="), m.start(group)
        while ahead < len(told) and told[ahead][0] + len(told[ahead][1]) <= at:
            ahead += 1
        if value and not (ahead < len(told) and told[ahead][0] < at + len(value)):
            out.append((at, value, m["name"] or ""))
    return sorted(told + out)


def words_beside(before: str, after: str) -> set[str]:
    return set(re.findall(r"[a-z_0-9]+", f"{before} {after}".lower()))


def describe(value: str, name: str, before: str, after: str, ordinary: np.ndarray) -> list[float]:
    """The forest's view of one candidate, in the order of ``FEATURES``."""
    shape = kinds(value)
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    beside = words_beside(before, after)
    named, harmless = is_telling(name), name.lower() in HARMLESS_NAMES.split() or bool(beside & set(HARMLESS_NAMES.split()))
    path = value.count("/") + value.count(".") + before.endswith(("/", "://", "\\"))
    changes = sum(a != b for a, b in zip(shape, shape[1:], strict=False)) / max(1, n - 1)
    return [float(n), changes, shape.count("d") / n, shape.count("U") / n, entropy, covered(value, ordinary), float(path), float(named), float(harmless), float(bool(beside & set(SECRET_NAMES.split())))]


def candidates(docs: DataFrame, ordinary: np.ndarray) -> DataFrame:
    """Every candidate of every text, with its features; the value itself leaves only as a digest."""
    shared = docs.sparkSession.sparkContext.broadcast(ordinary)
    names = [x.split()[0] for x in FINDING.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for at, value, name in spans_in(text or ""):
                    around = text[max(0, at - 40) : at], text[at + len(value) : at + len(value) + 20]
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    certain = certainty(value, name, words_beside(*around))
                    rows.append((doc_id, key, at, len(value), digest, certain, *describe(value, name, *around, shared.value)))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names).cast(TYPES)

    TYPES = pa.schema([(x.split()[0], {"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "double": pa.float64()}[x.split()[1]]) for x in FINDING.split(", ")])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, FINDING)


def fit_forest(findings: DataFrame):
    """Fit on labelled findings (``FEATURES`` and ``label``), at most ``LABELLED`` of each class.

    Returns a function from findings to findings with ``score``. With labels of one class alone every
    finding gets that class.
    """
    order = F.xxhash64("secret_sha256")
    one_each = findings.dropDuplicates(["secret_sha256"])
    chosen = cut_lineage(one_each.where("label = 1").orderBy(order).limit(LABELLED).unionByName(one_each.where("label = 0").orderBy(order).limit(LABELLED)).coalesce(1))
    classes = [r["label"] for r in chosen.select("label").distinct().collect()]
    if len(classes) < 2:
        return lambda df: df.withColumn("score", F.lit(float(classes[0] if classes else 0)))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=7, probabilityCol="chances")
    model = forest.fit(vector.transform(chosen.withColumn("label", F.col("label").cast("double"))))
    keep = lambda df: [*df.columns, vector_to_array("chances")[1].alias("score")]
    return lambda df: model.transform(vector.transform(df)).select(*keep(df))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """All candidates with their score, and whether they count as secrets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``labelled`` holds reviewed
    findings: columns as returned here, and ``label``. Positions count code points. Null texts have no
    findings; repeated rows repeat theirs.
    """
    top = frequent_words(cut_lineage(count_words(docs)), ORDINARY_WORDS).select("word").toArrow()
    ordinary = np.sort(top["word"].to_numpy().view(np.uint64))
    found = cut_lineage(candidates(docs, ordinary))
    if labelled is None:
        labelled = found.where("certain >= 0").withColumn("label", F.col("certain"))
    scored = fit_forest(labelled)(found)
    return scored.drop("certain").withColumn("is_secret", F.col("score") >= threshold)


def redacted(text: Column, spans: Column) -> Column:
    """The text with its spans (sorted array of start and length) replaced by a mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.concat(state["done"], before, F.lit("[secret]")).alias("done"), (span["start"] + span["length_chars"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The same documents with every secret replaced by ``[secret]``; ``n_chars`` follows if present."""
    keys = ["doc_id", "text_key"]
    spans = find_secrets(docs, labelled).where("is_secret").select(*keys, F.struct("start", "length_chars").alias("span"))
    spans = cut_lineage(spans.groupBy(keys).agg(F.array_sort(F.collect_set("span")).alias("spans")).withColumnsRenamed({k: f"{k}_found" for k in keys}))
    same = docs["doc_id"].cast("long").eqNullSafe(spans["doc_id_found"]) & F.xxhash64(docs["text"]).eqNullSafe(spans["text_key_found"])
    text = F.when(spans["spans"].isNull(), docs["text"]).otherwise(redacted(docs["text"], spans["spans"]))
    out = docs.join(spans, same, "left").select(*[(text.alias(c) if c == "text" else docs[c]) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
