"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from stockroom.llm import class_model, decontamination, fingerprints, language_id, near_duplicates, packing, repeated_spans, secrets, token_counts, toxicity

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{int(words * rng.random() ** 2)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ordinary texts with copies and near copies, and odd ones: null, empty, repeated, very long."""
    rng = random.Random(5)
    out = [(i, sentence(rng, rng.choice([3, 12, 60, 300])), "en", "x") for i in range(60)]
    out += [(100 + i, out[i][1], "en", "x") for i in range(5)]
    base = out[3][1].split() + sentence(rng, 80).split()
    for i in range(60):  # a family of near copies, larger than what counts as a costly group
        copy = list(base)
        copy[rng.randrange(len(copy))] = f"edit{i}"
        out.append((200 + i, " ".join(copy), "en", "x"))
    odd = [None, "", "   ", "one", "ÉÀ ß 日本語 😀", "a b  c\n\n d <|endoftext|> it's", sentence(rng, 20_000), "same same same"]
    out += [(300 + i, t, None, None) for i, t in enumerate(odd)]
    short = [f"s{i}" for i in range(8)]  # three shingles, and the same with a fourth
    out += [(400, " ".join(short[:7]), None, None), (401, " ".join(short), None, None)]
    return [*out, out[0], out[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns clash with names that operators use inside.
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, lang string, source string, key string, n int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def result(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_token_counts_equal_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = [(r[0], len((r[1] or "").encode()), len(exact.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert result(token_counts.count_tokens(docs)) == sorted((*c, c[2] > 2048) for c in counts)
    assert token_counts.count_tokens(empty).count() == 0


def test_packing_keeps_every_token_once_and_fills_sequences(docs, rows, empty):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_documents(docs).collect()
    expected = Counter()
    for r in rows:
        ids = [*exact.encode(r[1] or "", add_special_tokens=False).ids, 2]
        for k, (start, n) in enumerate(packing.cut(ids, 1024)):
            expected[(r[0], k, start, n, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[start : start + n])))] += 1
    assert Counter(tuple(r)[:5] for r in packed) == expected
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
    assert len(ends) <= math.ceil(sum(ends.values()) / 1024) + 1
    assert packing.pack_documents(empty).count() == 0


def components(rows: list[tuple]) -> list[tuple]:
    """(doc_id, number of shingles, component) by comparing all pairs."""
    sets = []
    for r in rows:
        words = SPACE_WORDS.findall((r[1] or "").translate(LOWER))
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    low: dict[int, int] = {}
    for i, r in enumerate(rows):
        low[find(i)] = min(low.get(find(i), r[0]), r[0])
    return sorted((r[0], len(s), low[find(i)]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    assert result(near_duplicates.link_documents(docs)) == components(rows)
    assert near_duplicates.link_documents(empty).count() == 0


def test_large_families_of_near_copies_equal_all_pairs(spark):
    # Copies made up for the test: each text of a family has up to 11 of its 150 words changed, so that some link and some do not.
    rng = random.Random(5)
    rows = []
    for _ in range(3):
        base = sentence(rng, 150, 5000).split()
        for n in range(90):
            words = list(base)
            for place in rng.sample(range(150), n % 12):
                words[place] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(words)))
    expected = components(rows)
    assert 3 < len({r[2] for r in expected}) < len(rows)
    assert result(near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == expected


def test_texts_that_share_only_a_passage_are_no_candidates(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [f"{passage} " + " ".join(f"{x}{i}" for i in range(120)) for x in "abcdefgh"]
    docs = spark.createDataFrame([(t,) for t in [*texts, f"{texts[0]} more"]], "text string")
    found = near_duplicates.signature_blocks(docs, 4).groupBy("bucket").applyInArrow(near_duplicates.match_bucket, near_duplicates.MATCHES)
    assert found.select("a", "b").distinct().count() > 20
    keys = [near_duplicates.set_key(s) for s in near_duplicates.shingle_sets(pa.array([texts[0], f"{texts[0]} more"]))]
    got = near_duplicates.overlapping(found, spark.createDataFrame([], "key long, n long")).collect()
    assert [sorted(r) for r in got] == [sorted(np.array(keys, np.uint64).view(np.int64).tolist())]


def test_contamination_equals_a_plain_search(spark, docs, rows, empty):
    long_text = rows[3][1] + " " + rows[7][1]
    items = [(1, " ".join(long_text.split()[:30])), (20, "one"), (3, None), (4, "..."), (5, "Same, SAME same"), (5, "Same, SAME same")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    expected = []
    for r in rows:
        words, hit, found = pattern.findall((r[1] or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= names
        expected.append((r[0], len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert result(decontamination.find_contamination(docs, benchmark).drop("text_key")) == sorted(expected)
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert not any(r["contaminated"] for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect())


def test_base_scores_follow_word_frequencies_and_classes_help(spark, docs, empty):
    rng = random.Random(1)
    topics = [[f"{t}{i}ing" for i in range(40)] for t in "abcd"]
    texts = [(i, " ".join(rng.choice(topics[i % 4]) for _ in range(60))) for i in range(200)] + [(998, None), (999, "Unseen")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    train = frame.where("doc_id < 150")
    counts = Counter(w for i, t in texts if i < 150 for w in [*SPACE_WORDS.findall(t.translate(LOWER)), None])
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in class_model.score_texts(frame, train).collect()}
    for i, text in texts:
        words = [*SPACE_WORDS.findall((text or "").translate(LOWER)), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i]["base_score"] == pytest.approx(base)
    assert all(got[i]["score"] > got[i]["base_score"] + 10 for i in range(150, 200))
    assert class_model.score_texts(docs.select("doc_id", "text"), empty).count() == docs.count()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "unt", "eiß"], "cc": ["ción", "que", "ñor"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[x], k=3)) for _ in range(8)), x) for i, x in enumerate(["aa", "bb", "cc"] * 40)]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)]
    got = {r["doc_id"]: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == x for i, _, x in rows[:-3])
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_fingerprints_follow_edits(docs, rows, empty):
    got = fingerprints.fingerprint_documents(docs, ranges=7).collect()
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0], r[1]))
    expected = []
    for (i, text), (_, following) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        n = len(text) // 4
        expected.append((i, len(text), hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()))
    assert sorted(tuple(r)[:3] for r in got) == sorted(expected)
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["fingerprint"] == by_id[100 + i]["fingerprint"] for i in range(5))
    long_ones = [r for r in got if r["n_chars"] > 300]
    assert min(r["near_edited"] for r in long_ones) > 0.4
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_toxicity_learns_word_beginnings(spark):
    # "grobl..." stands for an insult with changing endings; all words are made up.
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) + (f". You grobl{rng.choice('aeiou')}{i % 7} you." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "", 0)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [r for r in rows if got[r[0]]["held_out"]]
    assert len(held) > 50 and sum(got[i]["predicted"] == t for i, _, t in held) >= 0.98 * len(held)


def test_secrets_are_found_and_redacted(spark):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    hexa = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f"note password={hexa(20)} and card 4{rng.randrange(10**15):015d} end") for i in range(40)] + [(90, None), (91, "no secret here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(docs).collect()
    assert {r["doc_id"] for r in found if r["is_secret"]} == set(range(40))
    texts = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert texts[90] is None and texts[91] == "no secret here"
    assert all(texts[i] == re.sub(r"=[0-9a-f]{20}", "=[secret]", t) for i, t in rows[:40])


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """Each document without the bytes of 100-byte strings that started earlier."""
    texts = sorted({(r[0], (r[1] or "").encode()) for r in rows})
    seen, kept = set(), {}
    for i, text in texts:
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(text[p : p + 100])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        kept[i, text] = (i, len(text), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return sorted(kept[r[0], (r[1] or "").encode()] for r in rows)


@pytest.mark.parametrize("together", [20_000, 5])
def test_repeated_spans_are_removed(spark, docs, rows, empty, together):
    # With small limits, stretches of one anchor are sorted in parts.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2 * together)
    got = repeated_spans.remove_repeats(docs, together).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["doc_id"], r["n_bytes"], [tuple(x) for x in r["spans"]], bytes(r["kept"])) for r in got) == plain_removal(rows)
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_repeated_spans_of_passages_and_runs(spark):
    rng = random.Random(6)
    passage = sentence(rng, 60)
    rows = [(i, f"{sentence(rng, 30)} {passage[i % 7 :]} {sentence(rng, 30)}") for i in range(80)]
    rows += [(100, "a" * 3000), (101, "b" + "a" * 150), (102, "é" * 200), (103, "xyz" * 100), (104, passage[:100]), (105, passage[:99])]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_bytes"], [tuple(x) for x in r["spans"]], bytes(r["kept"])) for r in got) == plain_removal(rows)


def test_suffixes_are_sorted():
    rng = random.Random(7)
    data = b"".join(rng.choice([b"ab" * 30, b"ab" * 29 + b"c", b"b" * 45]) for _ in range(60))
    starts = list(range(len(data) - 99))
    group = [s % 3 for s in starts]
    order, head = repeated_spans.sort_suffixes(np.frombuffer(data, np.uint8), np.array(starts), np.array(group))
    strings = [(group[i], data[i : i + 100]) for i in order]
    assert strings == sorted(strings)
    assert [strings.index(x) for x in strings] == head.tolist()


def test_sketches_never_rule_out_links():
    rng = np.random.default_rng(8)
    for n in (5, 1020, 2040, 5000, 40_000):
        x = rng.integers(0, 1 << 64, n, np.uint64)
        cut = x[: -(-3 * n // 4)]
        other = rng.integers(0, 1 << 64, n, np.uint64)
        near, far = near_duplicates.sketch_differences([near_duplicates.sketch(x)] * 2, [near_duplicates.sketch(cut), near_duplicates.sketch(other)])
        assert near == n - len(cut)
        assert 7 * far > 2 * n


def test_signatures_of_a_very_long_text(spark):
    text = " ".join(map(str, range(500_004)))
    blocks = near_duplicates.signature_blocks(spark.createDataFrame([(text,)], "text string"), 4).collect()
    assert {np.frombuffer(b["spares"], np.uint16).item() for b in blocks} == {near_duplicates.signatures(next(near_duplicates.shingle_sets(pa.array([text]))))[1]}
    assert np.frombuffer(blocks[0]["spares"], np.uint16).item() >= 1 << 15


def test_one_of_near_copies_is_kept_whatever_the_ids(spark):
    # Ids are null or repeated; texts named "near" differ from "base" in their last word.
    base, other, third, fourth = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    near = {t: f"{t} more" for t in (base, other, third)}
    kept = [(1, base), (1, other), (None, fourth), (None, None), (None, ""), (2, ""), (2, None)]
    rows = [*kept, *kept, (5, near[base]), (None, near[other]), (None, third), (None, near[third])]
    got = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    rest = [tuple(r) for r in got if (r["text"] or "")[:2] != "c0"]
    assert sorted(rest, key=str) == sorted(kept, key=str)
    assert len(got) == len(kept) + 1


def test_long_secrets_and_json_passwords_are_redacted_whole(spark):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    some = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f"note password={some(20)} and card 4{rng.randrange(10**15):015d} end") for i in range(40)]
    rows += [(50, f"token={some(2000)} end"), (51, f'{{"password": "{some(12)}"}}')]
    texts = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (texts[50], texts[51]) == ("token=[secret] end", '{"password": "[secret]"}')


def test_classes_are_learned_for_all_but_rare_words(spark, monkeypatch):
    # Far more words than are exchanged one by one, in topics that their endings do not tell apart.
    rng = random.Random(10)
    topics = [[f"{t}{i}ing" for i in range(1000)] for t in "abcd"]
    rows = [(i, " ".join(rng.choice(topics[i % 4]) for _ in range(100))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda: {r["doc_id"]: (r["score"], r["score"] - r["base_score"]) for r in class_model.score_texts(docs, docs.where("doc_id < 700")).collect()}
    whole = scores()
    gains = [whole[i][1] for i in range(700, 800)]
    assert sum(gains) / len(gains) > 40, sum(gains) / len(gains)
    monkeypatch.setattr(class_model, "PART", 1500)
    parts = scores()
    assert all(parts[i][0] == pytest.approx(whole[i][0]) for i in whole)


def test_steps_of_the_cleaning_run_need_little_memory_for_much_text():
    column = pa.array([" ".join(f"word{i * k % 5_003}" for i in range(400)) for k in range(1, 1_501)])
    encoder = packing.IdEncoder(token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    grammar = toxicity.Grammar(np.zeros(0, np.uint64), np.zeros(0))
    for step in (near_duplicates.shingle_sets, encoder.texts, grammar.features):
        assert sum(1 for _ in step(column)) == len(column)  # fills what the worker keeps
        tracemalloc.start()
        for _ in step(column):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 5 * column.nbytes


def test_signatures_are_dealt_in_blocks_of_bounded_size(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 1_000)
    rng = random.Random(8)
    batches = [pa.record_batch([pa.array([sentence(rng, 200) for _ in range(20)])], names=["text"]) for _ in range(2)]

    class Rows:  # hands back the function that tasks run
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    blocks = list(near_duplicates.signature_blocks(Rows(), 3)(iter(batches)))
    sizes = [sum(len(x) // 4 for x in b.column("signs").to_pylist()) for b in blocks]
    hashes = [s for b in batches for s in near_duplicates.shingle_sets(b.column("text"))]
    each = [len(near_duplicates.signatures(s)[0]) for s in hashes]
    assert sum(sizes) == sum(each)
    assert len(blocks) > 2 and max(sizes) < 1_000 + max(each)
