"""Phrase mining against counts of every phrase, on rows made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from restwave.llm import collocations


def expected_phrases(rows, least, reported):
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    phrases = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inner = set()
    for (lang, words), a in phrases.items():
        for size in range(2, len(words)):
            parts = [(lang, words[i : i + size]) for i in range(len(words) - size + 1)]
            inner |= {part for part in parts if a >= counts[part]}
    scored = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in inner:
            n = totals[lang]
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (le * r), k, le, r) for k, (le, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return {(lang, i, p.decode(), -a, le, r, n, -s) for lang, found in scored.items() for i, (s, a, p, le, r, n) in enumerate(sorted(found)[:reported], 1)}


def test_phrases_equal_counts_of_every_phrase(frame):
    rng = np.random.default_rng(9)
    words = ["New", "york", "of", "the", "a", "state", "é", "\U0001F600", "x\x1cy", "city", "Ä"]
    marks = [" ", " ", " ", " \t ", ", ", ". ", "\n"]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(words, p=np.arange(11, 0, -1) / 66) + rng.choice(marks) for _ in range(rng.integers(0, 60)))
        rows.append((text + "new york state of mind " * (k % 3), ["en", "fr", None, "und"][k % 4], "x"))
    rows += [(None, "en", "x"), ("", "de", "x"), (rows[5][0], "en", "x")]
    found = collocations.mine_collocations(frame(rows, "text string, lang string, word string"), least=20, reported=40)
    assert {tuple(r) for r in found.collect()} == expected_phrases(rows, 20, 40)


def test_no_documents_have_no_phrases(frame):
    assert collocations.mine_collocations(frame([], "text string, lang string")).count() == 0
