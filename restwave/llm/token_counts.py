"""Token counts of texts by a finite-state transducer compiled from a tokenizer.

A state of the transducer is all that the rest of a word can depend on: the longest
ending of the word so far that may still grow into a token, and the last token up
to each place in it. A transition reads one byte and is annotated with the number
of tokens it adds; this may be negative where tokens join. States are compiled when
texts first reach them.

Texts are cut into chunks where no token can cross. Every chunk so starts in the
first state, whatever came before, and the maps of chunks compose by adding their
counts: one running sum over a block of texts gives the count of each.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import read_table, text_or_empty
from restwave.llm.merges import NEVER, Merges

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024

# Where byte-level tokenizers cut texts before merging.
CHUNK = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Chunks and states remembered between batches.
MAX_KNOWN = 500_000
TEXTS_AT_A_TIME = 500


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (chr(256 + i) for i in itertools.count())
    return [chr(b) if b in printable else next(others) for b in range(256)]


class CountingTransducer:
    """Counts the tokens of texts as the tokenizer in the file ``path`` gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in config["model"]["merges"]]
        ranks = {pair: i for i, pair in enumerate(pairs)}
        self.merges = Merges(set(config["model"]["vocab"]), lambda a, b: ranks.get((a, b), NEVER))
        self.growing = {t[:n] for t in self.merges.tokens for n in range(1, len(t))}
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in config["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}
        self.clear_states()

    def clear_states(self) -> None:
        # A state: the ending, and (last token, tokens counted from here back) for each place in it.
        first = ("", ((None, 0),))
        self.states, self.numbers = [first], {first: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and number of tokens added when ``state`` reads ``byte``."""
        ending, places = self.states[state]
        ending += self.symbols[byte]
        for start in range(len(ending)):
            token, (last, count) = ending[start:], places[start]
            if self.merges.is_token(token) and self.merges.fits(last, token):
                break
        added = count + 1
        places = [(t, n - added) for t, n in places] + [(token, 0)]
        cut = next(i for i in range(len(ending) + 1) if i == len(ending) or ending[i:] in self.growing)
        after = (ending[cut:], tuple(places[cut:]))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        self.steps[state][byte] = (self.numbers[after], added)
        return self.steps[state][byte]

    def count_chunk(self, chunk: str) -> int:
        state, total, steps = 0, 0, self.steps
        for byte in chunk.encode():
            step = steps[state].get(byte) or self.compile_step(state, byte)
            state, total = step[0], total + step[1]
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; the tokenizer's special strings count as one."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        if len(self.states) > MAX_KNOWN:
            self.clear_states()
        known, counts, ends = self.known, [], []
        specials = np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            specials[i] = len(parts) - 1
            for part in parts:
                for chunk in CHUNK.findall(part):
                    n = known.get(chunk)
                    if n is None:
                        n = known[chunk] = self.count_chunk(chunk)
                    counts.append(n)
            ends.append(len(counts))
        running = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(running[ends], prepend=0) + specials


@lru_cache(maxsize=2)
def load_transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``documents`` (doc_id, text).

    Null and empty texts have no tokens. Rows that repeat are counted separately
    and all kept; other columns are ignored. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR and must be readable on all executors.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    @F.pandas_udf("long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = load_transducer(path)
        for batch in texts:
            parts = [transducer.count(batch[i : i + TEXTS_AT_A_TIME].tolist()) for i in range(0, len(batch), TEXTS_AT_A_TIME)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, np.int64))

    text = text_or_empty()
    return documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``MAX_TOKENS``."""
    counted = count_tokens(read_table(spark, data_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
