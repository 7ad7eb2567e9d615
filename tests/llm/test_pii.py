"""Personal data search against the same patterns run by Python; every value is made up."""

from __future__ import annotations

import re

import pytest
from rows import ODD, documents

from tidemark.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items()
            for m in re.finditer(p, text or "") if valid(k, m[0])]


TEXTS = [
    *ODD,
    "🙂 ann.b@mail.example.com, x@y.com_c@d.com a@b..c q@w.e.r. and 10.0.0.1 10.0.0.256 1.2.3.4.5.6.7.8 001.02.3.4",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 5; +1 (555) 555-0100 +44 20 7946 0000. +1 2",
    "1 2 3 " * 4000, "9" * 20_000, "a.b" * 9000 + "@x.org", "1.1.1.1 " * 500,
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.SpanModel(spark)


def test_exact_spans_match(spark, model):
    got = {r.doc_id: r for r in pii.find(documents(spark, TEXTS), model).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in got[i].exact] == expected(text), text and text[:50]
        assert {tuple(s) for s in got[i].exact} <= {tuple(s) for s in got[i].spans}


def test_model_adds_loose_forms_only_in_context(spark, model):
    texts = ["Please call (555) 555-0123 before noon.", "The invoice no 555-555-0123 was sent.",
             "contact jane.roe [at] example [dot] org for help", "He looked at the dot matrix and left."]
    got = {r.doc_id: [s.kind for s in r.spans] for r in pii.find(documents(spark, texts), model).collect()}
    assert got == {0: ["phone"], 1: [], 2: ["email"], 3: []}


def test_mask(spark, model):
    texts = ["🙂 to a@b.org or +1 (555) 555-0100!", "a@b.org", "none", None]
    found = pii.find(documents(spark, texts), model)
    got = {r.doc_id: r.m for r in found.select("doc_id", pii.mask(found.text, found.spans).alias("m")).collect()}
    assert got == {0: "🙂 to [EMAIL] or [PHONE]!", 1: "[EMAIL]", 2: "none", 3: None}
