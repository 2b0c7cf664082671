"""Main text of web pages, chosen block by block by a recurrent labeller.

A page is read as a sequence of text blocks. Each is described by the tags and names
around it and by hashed words, and a bidirectional network labels it with the whole
page as context. It learns from pages that mark their article themselves. Their
blocks also appear with names exchanged for others of the same meaning, left out or
repeated, and with notices, comments and the like put between them, so that the network
knows names which the sample does not use and pages of any length.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import read_table, stored, text_or_empty
from restwave.llm.lstm import SequenceLabeller

NAME_SLOTS, WORD_SLOTS = 96, 16
# The labeller learns from at most so many pages, of at most so many characters each.
TRAINING_PAGES, MAX_TRAINING_CHARS = 400, 200_000
# Pages are labelled together up to these numbers of pages and of blocks, padding included.
PAGES_AT_A_TIME, BLOCKS_AT_A_TIME = 64, 16_384

MAIN_NAMES = ["article", "main", "content", "post", "entry", "story"]
OTHER_NAMES = [
    "nav", "header", "footer", "aside", "form", "button", "menu", "sidebar", "ad", "ads", "advert", "banner", "promo",
    "sponsored", "cookie", "consent", "notice", "popup", "newsletter", "subscribe", "comment", "comments", "reply",
    "related", "share", "social", "breadcrumb", "widget", "copyright", "login",
]
PLAIN_TAGS = ["div", "p", "section"]
HIDDEN_TAGS = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "select", "textarea"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Tags whose next sibling of the same kind ends them.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTAINERS = {"article", "aside", "blockquote", "body", "div", "footer", "form", "header", "main", "nav", "ol", "section", "table", "ul"}


@lru_cache(maxsize=100_000)
def slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode()) % slots


class BlockReader(HTMLParser):
    """Text blocks of a page in order, each with the names of the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.hidden = 0
        self.parts: list[str] = []
        self.around: frozenset[str] = frozenset()
        self.blocks: list[tuple[frozenset[str], str]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """End of the section at ``i``; one of an unknown kind counts as a comment, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.around, text))
        self.parts = []

    def leave(self, at: int) -> None:
        self.hidden -= sum(tag in HIDDEN_TAGS for tag, _ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag == "body" or tag in SELF_ENDING:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag or (tag == "body" and self.open[at][0] == "head"):
                    self.leave(at)
                    break
                if self.open[at][0] in CONTAINERS:
                    break
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        names = self.open[-1][1].union([tag], re.findall("[a-z]+", named.lower()))
        self.open.append((tag, names))
        self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break
            if tag in INLINE_TAGS and self.open[at][0] in CONTAINERS:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            if not self.parts:
                self.around = self.open[-1][1]
            self.parts.append(data)


def read_blocks(html: str) -> list[tuple[frozenset[str], str]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def features(blocks: list[tuple[frozenset[str], str]]) -> np.ndarray:
    """One row per block: hashed names around it, hashed words and its length."""
    out = np.zeros((len(blocks), NAME_SLOTS + WORD_SLOTS + 1), dtype=np.float32)
    for row, (names, text) in zip(out, blocks):
        row[[slot(name, NAME_SLOTS) for name in names]] = 1
        words = text.split()
        row[NAME_SLOTS:-1] = np.bincount([slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS) / len(words)
        row[-1] = np.log1p(len(words)) / 5
    return out


def examples(pages: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature rows and answers of pages that mark their article, as they are and altered."""
    rng = np.random.default_rng(5)
    rows, answers = [], []
    for html in pages:
        blocks = read_blocks(html)
        main = [not names.isdisjoint(MAIN_NAMES) and names.isdisjoint(OTHER_NAMES) for names, _ in blocks]
        if not any(main):
            continue
        rows.append(features(blocks))
        answers.append(np.array(main, dtype=np.float32))
        altered = []
        other_name = {name: str(rng.choice(MAIN_NAMES)) for name in MAIN_NAMES} | {
            name: str(rng.choice(OTHER_NAMES)) for name in OTHER_NAMES
        }
        for (names, text), is_main in zip(blocks, main):
            # Blocks are left out or repeated, so that their number and places tell nothing.
            renamed = {other_name.get(n, n) for n in names}
            if rng.random() < 0.5:
                renamed.add(str(rng.choice(PLAIN_TAGS)))
            altered += [(frozenset(renamed), text, is_main)] * int(rng.choice([0, 1, 1, 2, 4]))
            if rng.random() < 0.25:
                words = blocks[int(rng.integers(len(blocks)))][1].split()[: int(rng.integers(1, 40))]
                inserted = names.union([str(rng.choice(OTHER_NAMES)), str(rng.choice(PLAIN_TAGS))])
                altered.append((inserted, " ".join(words), False))
        if not altered:
            continue
        rows.append(features([(names, text) for names, text, _ in altered]))
        answers.append(np.array([a for *_, a in altered], dtype=np.float32))
    return rows, answers


def fit_labeller(pages: list[str]) -> SequenceLabeller | None:
    """Labeller trained on ``pages``; None if none of them marks an article."""
    rows, answers = examples(pages)
    if not rows:
        return None
    labeller = SequenceLabeller(NAME_SLOTS + WORD_SLOTS + 1)
    labeller.fit(rows, answers)
    return labeller


def main_texts(labeller: SequenceLabeller | None, pages: list[str]) -> list[str]:
    """Text of the blocks labelled as main in each page; without a labeller, of all blocks."""
    blocks = [read_blocks(html) for html in pages]
    out = [" ".join(text for _, text in b) for b in blocks]
    if labeller is None:
        return out
    # Pages of similar length are labelled together, very long ones alone.
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: -len(blocks[i]))
    while order:
        size = min(PAGES_AT_A_TIME, max(1, BLOCKS_AT_A_TIME // len(blocks[order[0]])))
        chosen, order = order[:size], order[size:]
        for i, chance in zip(chosen, labeller.predict([features(blocks[i]) for i in chosen])):
            out[i] = " ".join(text for (_, text), yes in zip(blocks[i], chance >= 0.5) if yes)
    return out


def training_pages(pages: DataFrame) -> list[str]:
    """At most ``TRAINING_PAGES`` pages that name a main part, spread evenly over the ids.

    They are chosen by id first, so that no other page is moved. Of pages with the same id one counts.
    """
    named = rf"(?i)<(?:{'|'.join(MAIN_NAMES)})\b|(?:class|id|role)\s*=[^<>]*\b(?:{'|'.join(MAIN_NAMES)})\b"
    usable = (F.length("html") <= MAX_TRAINING_CHARS) & F.col("html").rlike(named)
    keyed = pages.select(F.xxhash64("page_id").alias("key"), "html")
    chosen = keyed.where(usable).select("key").distinct().orderBy("key").limit(TRAINING_PAGES)
    chosen = F.broadcast(stored(chosen, "training-pages"))
    # The condition stands inside the aggregate, so that only chosen pages are tested again.
    rows = keyed.join(chosen, "key").groupBy("key").agg(F.min(F.when(usable, F.col("html"))).alias("html"))
    return [r["html"] for r in sorted(rows.collect(), key=lambda r: r["key"])]


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    Null and empty pages have an empty text. Repeated rows are read alike and all
    kept. Pages of any length are read whole. If no page of the table names a main
    part, there is nothing to learn from, and all visible text counts.
    """
    labeller = fit_labeller(training_pages(pages))

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        parts = [t for i in range(0, len(html), 500) for t in main_texts(labeller, html[i : i + 500].tolist())]
        return pd.Series(parts, dtype="object")

    return pages.select("page_id", "url", extracted(text_or_empty("html")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    extracted = extract_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
