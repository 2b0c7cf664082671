"""Removal of repeated passages against a search for every window, on rows made up for these tests."""

from __future__ import annotations

import numpy as np

from restwave.llm.anchors import WINDOW, remove_repeated_passages


def expected_rest(texts):
    """Number of removed words and the text left, with every window remembered."""
    seen, out = set(), {}
    for doc, text in enumerate(texts):
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            if window in seen:
                gone |= set(range(at, at + WINDOW))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_passages_equal_a_search_for_every_window(frame):
    rng = np.random.default_rng(5)
    source = [f"w{k}" for k in rng.integers(0, 4000, 900)]
    texts = [None, "", " \n\t", "a " * 70, "a " * 19, "b " * 20, "b " * 20, "x y   z\x1c " * 15]
    for _ in range(60):
        parts = []
        for _ in range(rng.integers(1, 5)):
            at, size = rng.integers(0, 850), rng.integers(5, 50)
            parts += source[at : at + size] + [f"new{rng.integers(1 << 40)}"] * int(rng.integers(2))
        texts.append("  ".join(parts))
    texts += texts[20:25] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = remove_repeated_passages(frame(rows, "doc_id long, text string, places string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == expected_rest(texts)
    assert all(sum(b - a for a, b in r["removed"]) == r["n_removed"] for r in found)


def test_odd_ids_and_empty_tables(frame):
    text = " ".join(f"v{k}" for k in range(40))
    rows = [(1, text), (1, text), (1, text + " end"), (None, text), (None, None)]
    found = remove_repeated_passages(frame(rows, "doc_id long, text string")).collect()
    # Equal rows count as one; of two texts with one id, one repeats the other.
    assert sorted(r["n_removed"] for r in found) in ([0, 0, 0, 40, 40], [0, 0, 40, 40, 40])
    assert remove_repeated_passages(frame([], "doc_id long, text string")).count() == 0
