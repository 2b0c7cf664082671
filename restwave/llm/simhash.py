"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint is a ring of four 16-bit segments. If two fingerprints differ in at
most three bits, then at some segment the chain that starts there stays within a
proportional share of the three: no difference in the first segment, at most one
over the first two, at most two over the first three. The first two budgets become
join keys, the third prunes candidates, and only then all 64 bits are compared.

Equal texts have one fingerprint and are linked through it, so the search costs
nothing for copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import numbered, read_table, stored, text_or_empty
from restwave.llm.components import connected_components
from restwave.operators.joins import join_lookup

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENT = 16
HASH_SEED = 42
# Hashes whose bits are counted at a time, which bounds memory for very long texts.
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASH_BLOCK):
        places = zip(starts[at : at + HASH_BLOCK].tolist(), ends[at : at + HASH_BLOCK].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in places])
        ones += np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of each document; a null text counts as empty."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", of_texts(text_or_empty()).alias("fingerprint"))


def chain_keys(fingerprints: DataFrame) -> DataFrame:
    """(key, fingerprint) rows: fingerprints within the first two budgets at a segment share a key there.

    The key holds the segment's number and the first two segments of the chain. A
    fingerprint is filed under its own key and under those with one more bit set
    in the second segment, so two that differ in one bit there meet.
    """
    keys = []
    for i in range(64 // SEGMENT):
        turned = F.shiftleft("fingerprint", SEGMENT * i).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - SEGMENT * i) if i else F.lit(0)
        )
        own = F.shiftrightunsigned(turned, 64 - 2 * SEGMENT).bitwiseOR(F.lit(i << (2 * SEGMENT)))
        keys.append(own)
        keys += [F.when(own.bitwiseAND(F.lit(1 << b)) == 0, own.bitwiseOR(F.lit(1 << b))) for b in range(SEGMENT)]
    return fingerprints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint").where("key is not null")


def turned_left(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit ``values`` rotated left by ``bits``."""
    return (values << bits) | (values >> ((np.uint64(64) - bits) % np.uint64(64)))


def links_under_keys(keys: np.ndarray, prints: np.ndarray) -> list[np.ndarray]:
    """Links between fingerprints that share a key, enough to connect all that are near each other.

    A fingerprint that has been reached is not compared again, so a dense group
    costs few passes over its members and gives one link for each.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    ends = np.append(starts[1:], len(keys))
    segment = (keys >> (2 * SEGMENT)).astype(np.uint64)
    turned = turned_left(prints.view(np.uint64), segment * np.uint64(SEGMENT))
    filed_own = (turned >> np.uint64(32)) == (keys & 0xFFFFFFFF).astype(np.uint64)
    chosen = (ends - starts > 1) & np.logical_or.reduceat(filed_own, starts)
    links = []
    for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist()):
        rest, frontier = turned[a:b], []
        original = prints[a:b]
        while len(rest):
            if not frontier:
                frontier.append((rest[0], original[0]))
                rest, original = rest[1:], original[1:]
            value, name = frontier.pop()
            differing = rest ^ value
            near = np.bitwise_count(differing >> np.uint64(SEGMENT)) <= MAX_BITS - 1
            near[near] = np.bitwise_count(differing[near]) <= MAX_BITS
            if near.any():
                links.append(np.stack([np.full(near.sum(), name), original[near]], axis=1))
                frontier += zip(rest[near], original[near])
                rest, original = rest[~near], original[~near]
    return links


def links_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each key of a partition ordered by key; a key may span batches."""
    keys, prints = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

    def linked(k: np.ndarray, p: np.ndarray) -> pd.DataFrame:
        found = links_under_keys(k, p) if len(k) else []
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])

    for batch in batches:
        k, p = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
        if not len(k):
            continue
        last = int(np.searchsorted(k, k[-1]))
        if last or (len(keys[-1]) and keys[-1][-1] != k[0]):
            yield linked(np.concatenate([*keys, k[:last]]), np.concatenate([*prints, p[:last]]))
            keys, prints = [], []
        keys.append(k[last:])
        prints.append(p[last:])
    yield linked(np.concatenate(keys), np.concatenate(prints))


def group_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, component) of all distinct fingerprints that have another one within ``MAX_BITS``."""
    filed = chain_keys(fingerprints).repartition("key").sortWithinPartitions("key")
    return connected_components(filed.mapInPandas(links_of_partition, "a long, b long"))


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id that chains of near fingerprints reach.
    Null and empty texts have fingerprint 0 and are grouped like any other. Null
    doc_ids are grouped too but never name a component, unless it has no other.
    """
    prints = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = group_fingerprints(distinct.select("fingerprint"))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = placed.join(named, "component").select("fingerprint", "component_id")
    return prints.join(lookup, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, repeated rows included."""
    rows = numbered(documents)
    grouped = group_near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), shingle_words)
    others = stored(grouped.where("doc_id != component_id").select(F.col("doc_id").alias("row_id")), "near-duplicates")
    return join_lookup(rows, others, "row_id", "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of every document."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
