"""Secrets and personal data against plain pattern searches, and texts that are hard to search."""

from __future__ import annotations

import re

import numpy as np
import pytest

from restwave.llm import personal_data, secret_scan

# Pieces of made-up credentials, addresses and numbers.
SECRET_PARTS = [
    "password", "Token", "api_key", "apikey", "SECRET", '"', "'", " ", "  ", ":", "=", "\n", "é", "\U0001F600", ",", "AKIA", "AKIA" + "Q7" * 8,
    "0123456789abcdef", "deadbeef", "Zx81kQm2Lp90", "a/b+c=", "user", "x", ".", "-", "_",
]
PERSONAL_PARTS = [
    "jo", "a.b", "@", "ex-1", ".", ".org", "é", "\U0001F600", " ", "-", "+", "(", ")", "1", "10", "255", "256", "007", "4111111111111111",
    "4111 1111", "1111-1111", "+49", "30", "123456", "\n", "%", "_", ",", "192.168.0.1", "5500005555555559",
]


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN_SECRETS = [
    (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]
PLAIN_PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
]


@pytest.mark.parametrize(
    ("find", "parts", "plain"),
    [(secret_scan.find_secrets, SECRET_PARTS, PLAIN_SECRETS), (personal_data.find_personal_data, PERSONAL_PARTS, PLAIN_PERSONAL)],
)
def test_certain_spans_equal_a_plain_search(frame, find, parts, plain):
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, rng.integers(1, 60))) for _ in range(1500)] + ["".join(rng.choice(parts, 6000))]
    expected = {
        i: sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m))
        for i, text in enumerate(texts)
    }
    found = find(frame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "base").collect()
    assert {r["doc_id"]: sorted((s["start"], s["kind"], s["end"]) for s in r["base"]) for r in found} == expected
    assert {kind for spans in expected.values() for _, kind, _ in spans} == set(range(len(plain)))


def test_long_runs_and_many_matches_are_scanned_whole(frame):
    # Made-up addresses and keys.
    texts = ["a" * 1_000_000, "7" * 1_000_000, "jo.b@ex.org, " * 20_000, "user: marie 0123456789abcdef0, " * 20_000]
    rows = frame(list(enumerate(texts)), "doc_id long, text string")
    secrets = {r["doc_id"]: (r["n"], r["m"]) for r in secret_scan.find_secrets(rows).selectExpr("doc_id", "size(base) n", "size(linked) m").collect()}
    assert secrets == {0: (1, 0), 1: (1, 0), 2: (0, 0), 3: (20_000, 20_000)}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(rows, "#").collect()}
    assert clean == {0: texts[0], 1: texts[1], 2: "#, " * 20_000, 3: texts[3]}


def test_overlapping_spans_are_replaced_by_one_mark(spark):
    rng = np.random.default_rng(2)
    text = "".join(rng.choice(list("abcé\U0001F600"), 3000))
    spans = sorted((int(a), int(a + rng.integers(1, 9))) for a in rng.choice(2990, 400, replace=False))
    expected, at = [], 0
    for start, end in spans:
        if start >= at:
            expected += [text[at:start], "#"]
        at = max(at, end)
    row = spark.createDataFrame([(text, [(a, 0, b, "") for a, b in spans])], "text string, spans array<struct<start:int,kind:int,end:int,value:string>>")
    got = row.select(personal_data.without_spans(row["text"], row["spans"], "#").alias("clean")).first()["clean"]
    assert got == "".join(expected) + text[at:]
