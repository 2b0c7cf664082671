"""Toxicity scores from a string kernel that tolerates gaps and inserted characters.

Two words are alike if they share subsequences of three letters; each gap between
the letters lowers the weight. A support vector machine separates insults from other
words in the space that a few landmark words span (the Nyström approximation of the
kernel). Its decision is linear in the subsequences, so training ends in one weight
per letter triple, and a text is scored by table lookups.

Labels belong to whole texts. Words that stand in several toxic texts and hardly in
clean ones serve as examples of insults, with spellings that have one more letter.
Characters other than letters are ignored inside a word,
and letters that stand alone in a row are read as one word.
"""

from __future__ import annotations

import collections
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import read_table, stored, text_or_empty

DECAY = 0.6
GAPS = [(a, b) for a in range(3) for b in range(3) if a + b <= 2]
MAX_TRAINING_TEXTS = 4000
MAX_TRAINING_CHARS = 20_000
LANDMARKS = 320
TEXTS_AT_A_TIME = 200
# Clean words to start from, and those added in each round because they still look like insults.
OTHER_WORDS, ADDED_WORDS, ROUNDS = 10_000, 5_000, 4
PENALTY = 0.02
# An insult stands in at least so many toxic texts, of which each clean text with it cancels some.
LEAST_EVIDENCE, CLEAN_COST = 5, 3

# Class of each byte: 1-26 for letters, 27-42 for the second byte of letters beyond ASCII,
# whose halves for small and capital letters coincide; 0 for ignored bytes.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[ord("a") : ord("z") + 1] = CLASSES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CLASSES[128:192] = 27 + np.arange(64) % 16
EDGE, LETTERS, BREAK = 43, 44, 255
CLASSES[list(b" \t\n\r\v\f")] = BREAK


@dataclass
class Words:
    """Letters of all words in a list of texts; ``word`` numbers them, ``text`` gives each word's text."""

    letters: np.ndarray
    word: np.ndarray
    text: np.ndarray
    sizes: np.ndarray


def read_words(texts: list[str]) -> Words:
    coded = [t.encode() + b"\n" for t in texts]
    classes = CLASSES[np.frombuffer(b"".join(coded), dtype=np.uint8)]
    text_of = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
    used = classes != 0
    classes, text_of = classes[used], text_of[used]
    broken = classes == BREAK
    word = np.cumsum(broken)
    letters, word, text_of = classes[~broken], word[~broken], text_of[~broken]
    if not len(letters):
        none = np.empty(0, dtype=np.int64)
        return Words(letters, none, none, none)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sizes, owner = np.diff(np.append(first, len(word))), text_of[first]
    # A word goes on with the next one if both are single letters of one text.
    alone = sizes == 1
    goes_on = np.concatenate([[False], alone[1:] & alone[:-1] & (owner[1:] == owner[:-1])])
    number = np.cumsum(~goes_on) - 1
    return Words(letters, np.repeat(number, sizes), owner[~goes_on], np.bincount(number, weights=sizes).astype(np.int64))


def spelled(words: Words) -> list[str]:
    """Each word as a string with one character per letter class."""
    ends = np.cumsum(words.sizes)
    text = (words.letters + 96).tobytes().decode("latin-1")
    return [text[e - n : e] for e, n in zip(ends.tolist(), words.sizes.tolist())]


def from_spelling(names: list[str]) -> Words:
    """Words from the strings that ``spelled`` gives, each as a text of its own."""
    sizes, numbers = np.array([len(n) for n in names], dtype=np.int64), np.arange(len(names))
    letters = np.frombuffer("".join(names).encode("latin-1"), dtype=np.uint8) - 96
    return Words(letters, np.repeat(numbers, sizes), numbers, sizes)


def triples(words: Words):
    """Triple code, word and weight of all subsequences, one pair of gaps at a time.

    Both edges of a word count as letters, so beginnings and endings are told apart.
    """
    stream = np.full(len(words.letters) + len(words.sizes) + 1, EDGE, dtype=np.int32)
    stream[np.arange(len(words.letters)) + words.word + 1] = words.letters
    word = np.cumsum(stream == EDGE) - 1
    for a, b in GAPS:
        reach = a + b + 2
        if len(stream) > reach:
            inside = word[:-reach] == word[reach - 1 : -1]
            code = (stream[:-reach] * LETTERS + stream[a + 1 : len(stream) - b - 1]) * LETTERS + stream[reach:]
            yield code[inside], word[:-reach][inside], DECAY ** (a + b)


def norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's vector if its subsequences all differ."""
    total = sum(DECAY ** (2 * (a + b)) * np.maximum(sizes - a - b, 0) for a, b in GAPS)
    return np.sqrt(np.maximum(total, 1.0))


def apply_table(words: Words, table: np.ndarray) -> np.ndarray:
    """Sum of ``table`` over the subsequences of each word, per unit of its vector's length."""
    total = np.zeros(len(words.sizes))
    for code, word, weight in triples(words):
        total += weight * np.bincount(word, weights=table[code], minlength=len(total))
    return total / norms(words.sizes)


def vectors(names: list[str], columns: np.ndarray) -> np.ndarray:
    """Subsequence weights of each name for the triples numbered in ``columns``; -1 leaves a triple out."""
    words = from_spelling(names)
    out = np.zeros((len(names), columns.max() + 1), dtype=np.float32)
    for code, word, weight in triples(words):
        used = columns[code] >= 0
        np.add.at(out, (word[used], columns[code][used]), np.float32(weight))
    return out / norms(words.sizes)[:, None].astype(np.float32)


def likeness(names: list[str], landmarks: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Kernel of every name with every landmark."""
    parts = [vectors(names[i : i + 500], columns) @ landmarks.T for i in range(0, len(names), 500)]
    return np.concatenate(parts)


def number_triples(names: list[str]) -> np.ndarray:
    """A column for each triple that occurs in ``names``, -1 for others."""
    columns = np.full(LETTERS**3, -1)
    seen = np.unique(np.concatenate([code for code, _, _ in triples(from_spelling(names))]))
    columns[seen] = np.arange(len(seen))
    return columns


def choose_insults(vocabulary: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words that toxic texts have and clean ones hardly do, the most frequent first."""
    bad = collections.Counter(w for ws, t in zip(vocabulary, toxic) if t for w in ws if len(w) > 2)
    clean = collections.Counter(w for ws, t in zip(vocabulary, toxic) if not t for w in ws if w in bad)
    chosen = [w for w, n in bad.items() if n - CLEAN_COST * clean[w] >= LEAST_EVIDENCE]
    return sorted(chosen, key=lambda w: (-bad[w], w))


def with_insertions(name: str) -> list[str]:
    """``name`` and its spellings with one more letter inside."""
    return [name] * 3 + [name[:i] + "xaeo"[i % 4] + name[i:] for i in range(1, len(name))]


def fit_squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a linear support vector machine; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    ridge = PENALTY * np.eye(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None].astype(np.float32)
        after = np.linalg.solve(a.T @ x[active] + ridge, a.T @ y[active])
        if np.allclose(after, w, atol=1e-9):
            break
        w = (w + after) / 2
    return w


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def strongest(self, texts: list[str]) -> np.ndarray:
        """Highest decision value among the words of each text; -2 without words."""
        out = np.full(len(texts), -2.0)
        for at in range(0, len(texts), TEXTS_AT_A_TIME):
            words = read_words(texts[at : at + TEXTS_AT_A_TIME])
            np.maximum.at(out, at + words.text, apply_table(words, self.table) + self.bias)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.strongest(texts) + self.offset, -30, 30)))


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Model of labelled ``texts``; it finds nothing toxic if no word explains the labels."""
    vocabulary: list[set[str]] = [set() for _ in texts]
    for at in range(0, len(texts), TEXTS_AT_A_TIME):
        words = read_words(texts[at : at + TEXTS_AT_A_TIME])
        for name, owner in zip(spelled(words), words.text.tolist()):
            vocabulary[at + owner].add(sys.intern(name))
    bad = choose_insults(vocabulary, toxic)
    if not bad:
        return ToxicityModel(np.zeros(LETTERS**3), 0.0, 0.0, -5.0)
    chosen = set(bad)
    others = collections.Counter(w for ws, t in zip(vocabulary, toxic) if not t for w in ws if w not in chosen)
    common = [w for w, _ in sorted(others.items(), key=lambda x: (-x[1], x[0]))]
    clean = common[:OTHER_WORDS]
    names = [v for w in bad for v in with_insertions(w)]
    # Landmarks: the insults seen most, and the clean words that most resemble them.
    columns = number_triples(bad[:LANDMARKS])
    nearest = likeness(clean, vectors(bad[:LANDMARKS], columns), columns).max(1, initial=0)
    centres = bad[:LANDMARKS] + [clean[i] for i in np.argsort(-nearest, kind="stable")[:LANDMARKS]]
    columns = number_triples(centres)
    landmarks = vectors(centres, columns)
    values, directions = np.linalg.eigh(landmarks @ landmarks.T)
    whiten = (directions / np.sqrt(np.maximum(values, 1e-3))).astype(np.float32)
    everything = from_spelling(common)
    x = likeness(names + clean, landmarks, columns) @ whiten
    for _ in range(ROUNDS):
        label = np.concatenate([np.ones(len(names)), -np.ones(len(clean))])
        weight = np.concatenate([np.ones(len(names)), [others[w] ** 0.5 for w in clean]])
        weight[label > 0] *= weight[label < 0].sum() / len(names)
        solution = fit_squared_hinge(np.column_stack([x, np.ones(len(x), np.float32)]), label, weight / weight.mean())
        table = np.zeros(LETTERS**3)
        table[columns >= 0] = ((whiten @ solution[:-1]) @ landmarks)[columns[columns >= 0]]
        model = ToxicityModel(table, float(solution[-1]), 1.0, 0.0)
        value = apply_table(everything, table)
        used = set(clean)
        hard = [common[i] for i in np.argsort(-value, kind="stable")[: 2 * ADDED_WORDS] if common[i] not in used][:ADDED_WORDS]
        clean = clean + hard
        x = np.concatenate([x, likeness(hard, landmarks, columns) @ whiten]) if hard else x
    return calibrated(model, texts, toxic)


def calibrated(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """``model`` with the threshold that errs least on the labelled texts at a score of one half."""
    value = model.strongest(texts)
    levels = np.unique(value)
    cuts = np.concatenate([levels[:1] - 1, (levels[1:] + levels[:-1]) / 2, levels[-1:] + 1])
    ordered_toxic, ordered_clean = np.sort(value[toxic]), np.sort(value[~toxic])
    errors = np.searchsorted(ordered_toxic, cuts) + len(ordered_clean) - np.searchsorted(ordered_clean, cuts)
    # Of thresholds that hardly differ, the lowest tolerates altered spellings best.
    cut = cuts[np.flatnonzero(errors <= errors.min() + len(texts) // 1000)[0]]
    model.slope, model.offset = 4.0, -4.0 * float(cut)
    return model


def training_texts(documents: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """At most ``MAX_TRAINING_TEXTS`` labelled texts of up to ``MAX_TRAINING_CHARS`` characters, spread evenly over the ids.

    They are chosen by id first, so that no other text is moved.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    short = documents.where(F.length("text") <= MAX_TRAINING_CHARS)
    chosen = short.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_TEXTS)
    chosen = F.broadcast(stored(chosen.distinct(), "training-rows"))
    rows = short.select("doc_id", "text").join(chosen, "doc_id").toPandas()
    return rows.sort_values(["doc_id", "text", "toxic"]).head(MAX_TRAINING_TEXTS)[["text", "toxic"]]


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row of ``documents`` (doc_id, text), learnt from ``labels`` (doc_id, toxic).

    Null and empty texts have the score of a text without insults. Repeated rows are
    scored alike and all kept; without labels every score is near zero.
    """
    sample = training_texts(documents, labels)
    model = fit_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int) == 1)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype="float64")

    return documents.select("doc_id", scored(text_or_empty()).alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels are never learnt."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
