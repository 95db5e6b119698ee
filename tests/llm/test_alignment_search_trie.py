"""Tokenizer alignment, vector search and the prefix trie against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import prefix_trie, tokenizer_alignment, vector_search
from stockroom.llm.token_counts import byte_symbols

ODD_TEXTS = [None, "", " ", "  lead", "trail  ", "a   b　 c", "<|endoftext|> x", "one\r\n\n two\n\n  three\tfour", "▁ a▁b", "É日本語 😀 naïve", "\x00 <0x41> ;\r\r x"]


def result(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_symbols())}
    held, counts, best = [], Counter(), defaultdict(int)
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            held.append((doc_id, 0, 0, 0, [], ""))
            continue
        owner = [[i for i, x in enumerate(part) for _ in x] for part in (a_bytes, b_bytes)]
        pairs = list(dict.fromkeys(zip(*owner, strict=True)))
        ends = [set(np.cumsum([len(x) for x in part]).tolist()) for part in (a_bytes, b_bytes)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(own[start:end])) for ids, own in ((a, owner[0]), (b, owner[1]))))
            start = end
        links = [(a[i], b[j]) for i, j in pairs]
        counts.update(set(links))
        held.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted(((d, n, m, g, len(x), sum(counts[p] == best[p[0]] for p in x), sum(counts[p] for p in x), h) for d, n, m, g, x, h in held), key=repr)


@pytest.mark.parametrize("common", [1 << 17, 20])
def test_alignment_equals_a_plain_version(spark, monkeypatch, common):
    """With few pairs sent to all tasks, most counts come back through runs."""
    monkeypatch.setattr(tokenizer_alignment, "COMMON", common)
    rng = random.Random(1)
    words = ["the", "tokenizer's", "Überraschung", "12345", "foo_bar()", "well,", "naïve", "x"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(60)]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(200, "long words " * 20_000), rows[0], (None, "no id")]
    docs = spark.createDataFrame([(*r, "clash", b"x") for r in rows], "doc_id long, text string, key string, pairs binary")
    assert result(tokenizer_alignment.align_documents(docs)) == plain_alignment(rows)
    assert tokenizer_alignment.align_documents(docs.limit(0)).count() == 0


def test_runs_merge_to_the_sums_of_their_pairs():
    rng = np.random.default_rng(2)
    runs, expected = [], Counter()
    for _ in range(150):
        low = int(rng.integers(0, 5000))
        keys = np.unique(rng.integers(low, low + 800, 300))
        runs.append(tokenizer_alignment.pack(keys, np.arange(len(keys)) + 1))
        expected.update(dict(zip(keys.tolist(), range(1, len(keys) + 1), strict=True)))
    merged = [dict(zip(k.tolist(), c.tolist(), strict=True)) for k, c in tokenizer_alignment.merge_runs(runs)]
    keys = [k for part in merged for k in part]
    assert keys == sorted(set(keys))
    assert {k: c for part in merged for k, c in part.items()} == expected


def plain_search(rows: list[tuple], k: int) -> list[tuple]:
    whole = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(whole):
        if i % 100 == 0:
            scores = sorted((-min(sum(a * b for a, b in zip(q, v, strict=False)), (1 << 63) - 1), j) for n, (j, v) in enumerate(whole) if n != at)
            out += [(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out, key=repr)


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=12) * rng.choice([0.1, 1, 5])).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(700)]  # one very common vector
    rows += [(3000, None), (3100, [1.0, None]), (3200, [float("nan")] * 12), (3300, [float("inf")] * 12), (3400, []), (3500, [0.0] * 12), (3600, [1.0, 2.0]), (None, [1.0] * 12), rows[100]]
    vectors = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, embedding array<float>, row int, length string").repartition(5)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    query = F.col("vec_id") % 100 == 0
    assert result(vector_search.largest_products(vectors, query)) == plain_search(rows, 10)
    assert vector_search.largest_products(vectors.limit(0), query).count() == 0
    few = vectors.where("vec_id in (0, 1, 2)")
    assert result(vector_search.largest_products(few, query)) == plain_search(rows[:3], 10)


def test_search_in_blocks_and_with_products_beyond_double_precision(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 2)
    rows = [(i * 50, [float(i * 1_000_003), 3e6 + i, -1.0]) for i in range(12)] + [(7, [1e17, 1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert result(vector_search.largest_products(vectors, F.col("vec_id") % 100 == 0, k=3)) == plain_search(rows, 3)


def plain_trie(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            tie = hashlib.md5(f"{len(role.encode())}:{role}{text}".encode()).digest()
            turns[conv].append(((turn is not None, turn or 0), tie, role, text))
    turns = {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = {p: hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest() for p in members}
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], digest[p]) for p, m in members.items()), key=repr)


def test_trie_equals_a_plain_version(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "héllo", "more " * 5])) for c in range(150) for t in range(rng.randrange(1, 9))]
    rows += [(1000 + c, t, "user", f"same {t}") for c in range(200) for t in range(3)]  # copies of one conversation
    rows += [(2000 + 5 * c, t, "user", f"turn {t // 7}") for c in range(3) for t in range(190)]  # longer than a stretch
    rows += [(3001, None, None, None), (3001, 0, "user", None), (3002, 1, "a", "tie"), (3002, 1, "a", "other"), (3002, 1, "a", "tie"), (None, 0, "user", "lost"), (3003, 0, "user", "x" * 100_000)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "conv_id long, turn long, role string, text string, depth int, name string").repartition(6)
    assert result(prefix_trie.shared_openings(table)) == plain_trie(rows)
    assert prefix_trie.shared_openings(table.limit(0)).count() == 0
    # Conversations that keep no turn of their own and find none to take over are members of the root only.
    alone = [(c, 0, "user", "x") for c in (1, 2, 3, 4)]
    assert result(prefix_trie.shared_openings(spark.createDataFrame(alone, "conv_id long, turn long, role string, text string"))) == plain_trie(alone)
