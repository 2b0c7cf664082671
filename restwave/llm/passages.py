"""Passages of test items inside documents, found through a positional inverted index.

The index stores where each word that occurs in a test item stands in the
documents. A passage of ten words is looked up from pairs of its four rarest words,
two of which stand in place even where any two words of the passage were changed.
The postings of a pair's rarer word, shifted by its place in the item, propose
alignments; the postings of the other word thin them out; the words around confirm
what is left. A third of all documents may share a passage: no step gathers the documents of one
word or one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restwave.llm.common import ascii_lower, read_table, stored, text_or_empty
from restwave.operators.joins import join_lookup, sized_lookup

# Words hold digits, lower-case letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
NEAR_WORDS = 8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of each test item: item, item_id, size, at and word."""
    rows = items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", words_of(text_or_empty()).alias("words")
    )
    return stored(rows.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word")), "item-words")


def build_index(documents: DataFrame, words: DataFrame) -> DataFrame:
    """Postings (row, doc_id, n_words, pos, term) of the terms in ``words`` (term, word).

    The word at position 0 is the empty one, which every document has, so that the
    index also lists all documents. Their own words count from 1.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words_of(text_or_empty()).alias("words")
    ).select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode(F.array_prepend("words", F.lit(""))).alias("pos", "word"))
    return stored(join_lookup(rows, words, "word").select("row", "doc_id", "n_words", "pos", "term"), "postings")


def rarest_pairs(places: DataFrame, index: DataFrame, window: int, near_words: int) -> DataFrame:
    """Pairs (at_1, term_1, at_2, term_2) of the rarest words of each window of the items.

    Where ``near_words`` words of a window stand in place, so do both words of one
    of its pairs. Where one word is enough, each is paired with itself.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    word = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")
    ranked = places.join(counts, "term", "left").select(
        "item", "size", "at", F.sort_array(F.collect_list(word).over(ahead)).alias("by_rarity")
    )
    rarest = F.slice("by_rarity", 1, max(window - near_words, 0) + 2) if near_words > 1 else F.col("by_rarity")
    alone = F.least(F.col("size"), F.lit(near_words)) <= 1
    return (
        ranked.where(F.col("at") <= F.greatest(F.col("size") - window, F.lit(0)))
        .select("item", alone.alias("alone"), rarest.alias("rarest"))
        .select("item", "alone", "rarest", F.posexplode("rarest").alias("i", "first"))
        .select("item", "alone", "i", "first", F.posexplode("rarest").alias("j", "second"))
        .where(F.when(F.col("alone"), F.col("i") == F.col("j")).otherwise(F.col("i") < F.col("j")))
        .select("item", F.col("first.at").alias("at_1"), F.col("first.term").alias("term_1"), F.col("second.at").alias("at_2"), F.col("second.term").alias("term_2"))
        .distinct()
    )


def find_alignments(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """(row, item, shift, found_at) where both words of a pair stand at the right distance."""
    pairs = stored(pairs, "rarest-pairs")
    proposed = join_lookup(index, pairs.withColumnRenamed("term_1", "term"), "term").select(
        "row", "item", "at_1", (F.col("pos") - F.col("at_1")).alias("shift"), (F.col("pos") - F.col("at_1") + F.col("at_2")).alias("pos"), F.col("term_2").alias("term")
    )
    seconds = sized_lookup(pairs.select(F.col("term_2").alias("term")).distinct())
    partners = index.join(seconds, "term", "left_semi").select("row", "pos", "term")
    return proposed.join(partners, ["row", "pos", "term"]).groupBy("row", "item", "shift").agg(F.collect_set("at_1").alias("found_at"))


def matched_words(index: DataFrame, alignments: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """(row, item, item_id, size, shift, matched): ordered item positions whose word stands in the document."""
    nearby = F.exists("found_at", lambda at: F.abs(F.col("at") - at) < window)
    expected = join_lookup(alignments, places, "item").where(nearby).select(
        "row", "item", "item_id", "size", "shift", "at", (F.col("shift") + F.col("at")).alias("pos"), "term"
    )
    found = expected.join(index.select("row", "pos", "term"), ["row", "pos", "term"])
    return found.groupBy("row", "item", "item_id", "size", "shift").agg(F.sort_array(F.collect_list("at")).alias("matched"))


def windows_with(matched: Column, needed: Column, span: Column) -> Column:
    """Members of ``matched`` from which ``needed`` members lie within ``span`` positions."""
    return F.filter(matched, lambda at, k: F.get(matched, k + needed - 1) - at < span)


def find_passages(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, near_words: int = NEAR_WORDS
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with what it shares with ``items`` (item_id, text).

    ``n_hit`` counts the document's words inside exact windows, ``item_ids`` lists
    the items they come from as ordered strings, ``near_item_ids`` those of which
    at least ``near_words`` words of a window stand in place. An item shorter than
    a window is one window. Null texts have no words; an item without item_id hits
    words but is not listed; items that share an item_id count as one; repeated
    documents are looked up separately.
    """
    places = item_words(items)
    terms = places.select("word").union(places.sparkSession.range(1).select(F.lit(""))).distinct()
    terms = stored(terms.select("word", F.monotonically_increasing_id().alias("term")), "terms")
    places = stored(join_lookup(places, terms, "word").drop("word"), "item-terms")
    index = build_index(documents, terms)
    alignments = find_alignments(index, rarest_pairs(places, index, window, near_words))
    width = F.least(F.col("size"), F.lit(window)).alias("width")
    shared = matched_words(index, alignments, places, window).select("row", "item_id", "shift", "matched", width)
    shared = stored(
        shared.select(
            "row", "item_id", "shift", "width",
            windows_with(F.col("matched"), F.col("width"), F.col("width")).alias("exact"),
            windows_with(F.col("matched"), F.least(F.col("width"), F.lit(near_words)), F.col("width")).alias("near"),
        ).where(F.size("near") > 0),
        "shared-passages",
    )
    exact = shared.where(F.size("exact") > 0)
    hit = exact.select("row", "shift", "width", F.explode("exact").alias("at")).select(
        "row", F.explode(F.sequence(F.col("shift") + F.col("at"), F.col("shift") + F.col("at") + F.col("width") - 1)).alias("pos")
    )
    n_hit = hit.distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    from_exact = F.when(F.size("exact") > 0, F.col("item_id").cast("string"))
    names = shared.groupBy("row").agg(
        F.sort_array(F.collect_set(from_exact)).alias("item_ids"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near_item_ids"),
    )
    none = F.array().cast("array<string>")
    listed = index.where("pos = 0").select("row", "doc_id", "n_words")
    return listed.join(names.join(n_hit, "row", "left"), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )


def without_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``documents`` that share no window of words with ``items``."""
    # Equal texts share their passages, so a digest of the text serves as the key.
    digest = F.struct(F.xxhash64(text_or_empty()), F.hash(text_or_empty()))
    found = find_passages(documents.select(digest.alias("doc_id"), "text"), items)
    hit = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("digest")).distinct(), "contaminated")
    rows = documents.select(F.struct("*").alias("row"), digest.alias("digest"))
    return join_lookup(rows, hit, "digest", "left_anti").select("row.*")


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )
