"""Phrases whose words occur together more often than by chance, counted in stripes.

A stripe belongs to a prefix and counts the words that follow it. Each task builds stripes
for its texts, and adding them up element by element gives those of the corpus. Their
elements (prefix, word, n) are dealt to buckets, so that many tasks share the stripe of a
common prefix.
An element is the count of an extension, and with its prefix the phrase one word longer; so
the same table holds the totals of both parts of a cut, and the largest element of a
phrase's stripe tells whether a longer phrase makes it needless.

Nearly all phrases are rare. Words and pairs are first counted by hash, then triples of
frequent pairs, and a filter of fixed size keeps those that may be frequent. Stripes are
then built only where every pair and triple of neighbours passes. The filter lets too many through, never too few, so counts are exact.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restwave.llm.blocks import text_blocks
from restwave.llm.common import read_table, stored

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED = 2000
NO_LANG = "und"

# A word of the filter has 64 places. It takes 16 MB, and more places only make it finer.
FILTER_WORDS = 1 << 21
# Texts counted together, and words remembered.
TEXT_BYTES = 1 << 24
KNOWN_WORDS = 1 << 19
# The products may pass 64 bits.
EXACT_SCORE = "(1000 * cast(a as decimal(16,0)) * cast(total as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
# First ranking of each language's phrases in parts, so that no task ranks all of them.
RANKED_PARTS = 64

MIXER = np.uint64(0x9E3779B97F4A7C15)
# Marks that end a piece of text become one of them, which is then a word of its own.
END = b"."
PIECE_ENDS = b".,;:!?\n\v\f\r"
TO_END = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))


class Words(dict):
    """Numbers of the words met so far, with their hashes; 0 ends a piece."""

    def __init__(self) -> None:
        super().__init__({END: 0})
        self.hashes = np.zeros(1, dtype=np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def numbered(self, text: str) -> list[int]:
        marked = text.encode().lower().translate(TO_END).replace(END, b" . ")
        return [self[w] for w in marked.split()]

    def known_hashes(self) -> np.ndarray:
        new = [hashlib.blake2b(w, digest_size=8).digest() for w in list(self)[len(self.hashes) :]]
        self.hashes = np.concatenate([self.hashes, np.frombuffer(b"".join(new), dtype=np.uint64)])
        return self.hashes


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIXER
    return values ^ (values >> np.uint64(32))


def by_language(batches: Iterator[pa.RecordBatch], known: Words) -> Iterator[tuple[str, np.ndarray]]:
    """Languages and the numbered words of their texts, for a bounded amount of text at a time."""
    waiting: dict[str, list[int]] = {}
    size = 0
    for block in text_blocks(batches):
        for lang, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
            waiting.setdefault(lang, [0]).extend([*known.numbered(text), 0])
            size += len(text)
        if size >= TEXT_BYTES or len(known) > KNOWN_WORDS:
            yield from ((lang, np.array(words)) for lang, words in waiting.items())
            waiting, size = {}, 0
            if len(known) > KNOWN_WORDS:
                known.clear()
                known.__init__()
    yield from ((lang, np.array(words)) for lang, words in waiting.items())


def phrase_keys(lang: str, words: np.ndarray, known: Words) -> tuple[np.ndarray, ...]:
    """Hashes of the word at each place and of the pair and triple that start there, in their language."""
    own = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)
    single = mixed(known.known_hashes()[words] + own)
    pairs = mixed(single[:-1] * MIXER + single[1:])
    return single, pairs, mixed(pairs[:-1] * MIXER + single[2:])


def frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits set for the hashes of all words, pairs and triples of ``texts`` that occur ``least`` times."""
    short = counted_bits(texts, least, None)
    return short | counted_bits(texts, least, short)


def counted_bits(texts: DataFrame, least: int, bits: np.ndarray | None) -> np.ndarray:
    """The filter of words and pairs, or with their ``bits`` that of triples made of frequent pairs."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for lang, words in by_language(batches, known):
            single, pairs, triples = phrase_keys(lang, words, known)
            linked = (words[:-1] > 0) & (words[1:] > 0)
            if shared.value is None:
                wanted = [single[words > 0], pairs[linked]]
            else:
                linked &= passes(shared.value, pairs)
                wanted = [triples[linked[:-1] & linked[1:]]]
            for keys in wanted:
                key, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.pmod("key", F.lit(FILTER_WORDS * 64))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = counts.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, dtype=np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = np.mod(keys.view(np.int64), FILTER_WORDS * 64)
    return (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0


def phrase_stripes(texts: DataFrame, least: int, most_words: int) -> DataFrame:
    """(lang, prefix, word, n) of every phrase of up to ``most_words`` words that occurs ``least`` times.

    Single words have an empty prefix. The row without prefix and word counts all words.
    """
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(frequent_filter(texts, least))

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for lang, words in by_language(batches, known):
            single, pairs, triples = phrase_keys(lang, words, known)
            used = words > 0
            linked = used[:-1] & used[1:] & passes(shared.value, pairs)
            chained = linked[:-1] & linked[1:] & passes(shared.value, triples)
            spelled = list(known)
            found = [([None], [None], [int(used.sum())], [""])]
            at = np.flatnonzero(used & passes(shared.value, single))
            # Each stripe's prefix has a number, so that prefix and next word make up one number.
            prefix, texts_of = np.zeros(len(at), dtype=np.int64), [""]
            for size in range(1, most_words + 1):
                elements, element, n = np.unique(prefix * len(spelled) + words[at + size - 1], return_inverse=True, return_counts=True)
                stripe, word = np.divmod(elements, len(spelled))
                prefixes, following = [texts_of[k] for k in stripe], [spelled[k].decode() for k in word]
                texts_of = [f"{p} {w}" if p else w for p, w in zip(prefixes, following)]
                found.append((prefixes, following, n.tolist(), texts_of))
                # A phrase grows by one word if that word's last pair, and then triple, may be frequent.
                joined, back = (linked, 1) if size == 1 else (chained, 2)
                inside = at + size < len(words)
                longer = np.zeros(len(at), dtype=bool)
                longer[inside] = joined[at[inside] + size - back]
                at, prefix = at[longer], element[longer]
            yield dealt(lang, *(list(itertools.chain.from_iterable(c)) for c in zip(*found)))

    def dealt(lang: str, prefixes: list, words: list, n: list, phrases: list) -> pa.RecordBatch:
        """The elements as a row for each bucket; a common prefix is spread over all of them."""
        bucket = np.array([zlib.crc32(phrase.encode()) % buckets for phrase in phrases])
        order = np.argsort(bucket, kind="stable")
        heads = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        ends = pa.array(np.append(heads, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(c, t).take(pa.array(order))) for c, t in ((prefixes, pa.string()), (words, pa.string()), (n, pa.int64()))]
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][heads], pa.int32()), pa.array([lang] * len(heads)), *lists], ["bucket", "lang", "prefix", "word", "n"])

    def merged(rows: pa.Table) -> pa.Table:
        """The stripes' elements in one bucket, added up over all texts."""
        rows = rows.combine_chunks()
        columns = {"lang": rows["lang"].take(pc.list_parent_indices(rows["n"]))} | {c: pc.list_flatten(rows[c]) for c in ("prefix", "word", "n")}
        total = pa.table(columns).group_by(["lang", "prefix", "word"]).aggregate([("n", "sum")]).rename_columns(["lang", "prefix", "word", "n"])
        return total.filter(pc.or_(pc.greater_equal(total["n"], least), pc.is_null(total["word"])))

    packed = texts.mapInArrow(built, "bucket int, lang string, prefix array<string>, word array<string>, n array<long>")
    return packed.groupBy("bucket").applyInArrow(merged, "lang string, prefix string, word string, n long")


def mine_collocations(documents: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, reported: int = REPORTED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``reported`` strongest phrases of each language of ``documents`` (text, lang).

    A phrase has 2 to ``most_words`` words, stands within a piece of text between marks, and
    occurs ``least`` times (a). Cut in two parts that occur l and r times among n words, it
    scores 1000 * a * n / (l * r), rounded down; its weakest cut counts, of equal ones the
    first. Phrases that never stand outside a longer one of these are left out. Null texts have no words, a null lang counts as ``und``.
    Repeated rows count each time. Other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    stripes = stored(phrase_stripes(texts, least, most_words), "stripes")
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    known = stripes.where("word is not null").select("lang", "prefix", phrase.alias("phrase"), F.col("n").alias("a"))
    known = known.withColumn("words", F.split("phrase", " "))
    longer = known.where("prefix != ''")
    # Every longer phrase around a given one contains one of those with a single word more, and occurs no more often.
    rest = F.array_join(F.slice("words", 2, most_words), " ")
    around = longer.select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = longer.join(around, ["lang", "phrase"], "left").where("longest is null or longest < a").drop("longest")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    first, second = F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    counts = known.select("lang", "phrase", "a")
    cuts = cuts.select("lang", "phrase", "a", "k", first.alias("first"), second.alias("second"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "second", "r"), ["lang", "second"])
    totals = stripes.where("word is null").select("lang", F.col("n").alias("total"))
    cuts = cuts.join(totals, "lang").withColumn("score", F.expr(EXACT_SCORE))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    ahead = weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= reported)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
