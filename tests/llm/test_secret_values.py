"""Whole credential values are found and redacted. All credentials here are made up for the test."""

from __future__ import annotations

import random

import pytest

from stockroom.llm import decontamination, secrets

MADE_UP = {
    "password=p@ssw0rd!2024x": ["p@ssw0rd!2024x"],
    "db_password: Tr0ub4dor&3xyzQ, then": ["Tr0ub4dor&3xyzQ"],
    '{"api-key": "two words 12", "n": 1}': ["two words 12"],
    "x" * 45 + "0123456789abcdef": ["x" * 45 + "0123456789abcdef"],
    "the author: somebody and a tokenizer: whatever": ["somebody", "whatever"],
}


@pytest.mark.parametrize("text", MADE_UP)
def test_candidates_are_whole_values(text):
    assert [value for _, value, _ in secrets.spans_in(text)] == MADE_UP[text]


def test_what_is_certain():
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    assert secrets.certainty("correcthorsebatterystaple", "password") == -1
    assert secrets.certainty(digest, "", {"git", "sha"}) == 0
    assert secrets.certainty(digest, "db_password", {"git", "sha"}) == 1
    assert secrets.certainty("changeme2024", "password") == 0


def test_redaction_leaves_nothing_of_a_value(spark):
    rng = random.Random(8)
    values = ["".join(rng.choices("abcdefXYZ0123456789!&$%", k=14)) + "7q" for _ in range(40)]
    rows = [(i, f"login with password={v} on card 4{i:015d} now", "clash") for i, v in enumerate(values)]
    docs = spark.createDataFrame([*rows, (99, None, "clash")], "doc_id long, text string, spans string")
    texts = {r["doc_id"]: (r["text"], r["spans"]) for r in secrets.redact_secrets(docs).collect()}
    assert texts == {99: (None, "clash"), **{i: (f"login with password=[secret] on card 4{i:015d} now", "clash") for i in range(40)}}
    assert secrets.redact_secrets(docs.limit(0)).count() == 0


def test_greek_capitals_match_however_words_are_separated(spark):
    words = [f"ΛΟΓΟΣ{c}ΟΣ" for c in "ΑΒΓΔΕΖΗΘΙΚ"]
    docs = spark.createDataFrame([(1, ".".join(words)), (2, " ".join(words)), (3, " ".join(words[:9]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {1: 10, 2: 10, 3: 0}
