"""Removal of text that occurs earlier, by suffix arrays over the repeated parts.

A byte is removed if it lies in a string of ``SPAN`` bytes that also starts earlier in
the corpus. Sorting every suffix of a large corpus is out of reach, and most text is
unique. So each string is first filed under the smallest hash of the short strings in
it, which equal strings share. A stretch whose hash occurs once holds no repeats. Where
all stretches of a hash have one digest, the earliest is kept whole. Only where they
differ, one of each digest is collected and sorted in shards by hash: equal strings are
neighbours there, and the earliest of them is kept.

What is removed from a document are then its repeated strings without those kept, so
copies of a passage, however many, never meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.blocks import text_blocks
from restwave.llm.common import read_table, stored, text_or_empty
from restwave.llm.suffixes import suffix_order

SPAN = 100
SHORT = 32
# Longest row of strings with one hash that is collected in one piece.
MAX_STRETCH = 400
SHARD_BYTES = 1 << 21
# Texts hashed at a time, small enough for a processor's cache.
HASHED_BYTES = 1 << 18
LAST = (1 << 63) - 1

MIXER = np.random.default_rng(3).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)


def short_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SHORT`` bytes from each place on, by doubling."""
    hashes, reach = MIXER[data], 1
    while reach < SHORT:
        hashes = hashes[:-reach] * MIXER[reach] + hashes[reach:]
        reach *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIXER[0]
    return hashes ^ (hashes >> np.uint64(32))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def recurring(hashes: np.ndarray, filed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places, within reach of one string, with the same hash that strings are filed under."""
    width = SPAN - SHORT + 1
    none = np.zeros(width - 1, dtype=np.uint64)
    # A string is filed under a hash exactly if that is the largest of the smallest hashes around it.
    largest = ~smallest_ahead(~np.concatenate([none, filed, none]), width)
    used = np.flatnonzero(largest == hashes)
    pairs = np.flatnonzero((hashes[used[1:]] == hashes[used[:-1]]) & (np.diff(used) <= width))
    return used[pairs], used[pairs + 1]


def digests(hashes: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Digest of each stretch: a polynomial of the hashes in it, from differences of running sums."""
    base = int(MIXER[1])
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), base, dtype=np.uint64)))
    inverses = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), pow(base, -1, 1 << 64), dtype=np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))
    return (sums[at + size + SPAN - SHORT] - sums[at]) * inverses[at] + size.astype(np.uint64)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, start, number of strings, hash and digest of each row of strings filed under one hash.

    The last value tells whether a hash occurs in the stretch twice, as it does if one
    of its strings repeats there.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = np.empty(0, dtype=np.int64)
    if len(data) < SPAN:
        return none, none, none, none, none, none
    hashes = short_hashes(data)
    filed = smallest_ahead(hashes, SPAN - SHORT + 1)
    begins = np.cumsum(sizes) - sizes
    # Strings start up to here in each text; what follows up to the next text belongs to none.
    ends = begins + np.maximum(sizes - SPAN + 1, 0)
    heads = np.unique(np.concatenate([np.flatnonzero(filed[1:] != filed[:-1]) + 1, begins, ends]))
    heads = heads[heads < len(filed)]
    size = np.diff(np.append(heads, len(filed)))
    owner = np.searchsorted(begins, heads, side="right") - 1
    inside = heads < ends[owner]
    heads, size, owner = heads[inside], size[inside], owner[inside]
    parts = -(-size // MAX_STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    at = np.repeat(heads, parts) + part * MAX_STRETCH
    size = np.minimum(np.repeat(size, parts) - part * MAX_STRETCH, MAX_STRETCH)
    owner = np.repeat(owner, parts)
    first, second = recurring(hashes, filed)
    twice = np.searchsorted(first, at) < np.searchsorted(second, at + size + SPAN - SHORT)
    return owner, at - begins[owner], size, filed[at].view(np.int64), digests(hashes, at, size).view(np.int64), twice


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` as (doc, version, text): a place in the corpus, and the text's hash beside it.

    Both come from the row alone, so they are the same whenever it is read again.
    """
    text = text_or_empty()
    return documents.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("version"), text.alias("text")
    )


def filed_stretches(documents: DataFrame) -> DataFrame:
    """(doc, version, hash, digest, start, size, times) of every stretch of strings in ``documents``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=HASHED_BYTES):
            owner, start, size, filed, digest, twice = stretches(block["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc"].take(pa.array(owner)),
                    block["version"].take(pa.array(owner)),
                    pa.array(filed),
                    pa.array(digest),
                    *[pa.array(c.astype(np.int32)) for c in (start, size, twice + 1)],
                ],
                ["doc", "version", "hash", "digest", "start", "size", "times"],
            )

    return documents.select("doc", "version", "text").mapInArrow(found, "doc long, version long, hash long, digest long, start int, size int, times int")


def collected(places: DataFrame) -> DataFrame:
    """(hash, bytes, doc, version, start): the text of each stretch listed in ``places``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc, version, text, places in zip(*(block[c].to_pylist() for c in ("doc", "version", "text", "places"))):
                data = text.encode()
                rows += [(p["hash"], data[p["start"] : p["start"] + p["size"] + SPAN - 1], doc, version, p["start"]) for p in places]
            columns = list(zip(*rows))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["hash", "bytes", "doc", "version", "start"])

    return places.mapInArrow(cut, "hash long, bytes binary, doc long, version long, start int")


def earliest_strings(pieces: list[bytes], doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of each string of ``SPAN`` bytes that starts nowhere earlier in ``pieces``."""
    sizes = np.array([len(p) + 1 for p in pieces])
    # 0 ends the whole, 1 ends a piece, bytes follow from 2 on.
    data = np.frombuffer(b"\0".join(pieces) + b"\0\0", dtype=np.uint8)
    codes = data.astype(np.int16) + np.int16(2)
    ends = np.cumsum(sizes)
    codes[ends - 1], codes[-1] = 1, 0
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(piece)) - (ends - sizes)[piece]
    order = suffix_order(codes, SPAN)
    order = order[order < len(piece)]
    order = order[offset[order] + SPAN < sizes[piece[order]]]
    # Common prefix of each string with its neighbour, up to the length that counts, eight bytes at a time.
    words, width = data.astype(np.uint64), 1
    while width < 8:
        words = words[:-width] << np.uint64(8 * width) | words[width:]
        width *= 2
    alike = np.arange(1, len(order))
    for at in [*range(0, SPAN - width, width), SPAN - width]:
        alike = alike[words[order[alike] + at] == words[order[alike - 1] + at]]
    group = np.ones(len(order), dtype=np.int64)
    group[alike] = 0
    group = np.cumsum(group)
    where = piece[order]
    by_place = np.lexsort((start[where] + offset[order], version[where], doc[where], group))
    first = by_place[np.append(True, np.diff(group[by_place]) != 0)] if len(group) else by_place
    kept = np.sort(order[first])
    return piece[kept], offset[kept]


def kept_in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc, version, start, size) of the strings to keep, from pieces ordered by hash."""
    def kept(rows: pd.DataFrame) -> pd.DataFrame:
        doc, version, start = (rows[c].to_numpy() for c in ("doc", "version", "start"))
        piece, offset = earliest_strings(rows["bytes"].tolist(), doc, version, start)
        heads = np.flatnonzero(np.append(True, (np.diff(piece) != 0) | (np.diff(offset) != 1))) if len(piece) else piece
        size = np.diff(np.append(heads, len(piece)))
        p = piece[heads]
        return pd.DataFrame({"doc": doc[p], "version": version[p], "start": start[p] + offset[heads], "size": size})

    waiting: list[pd.DataFrame] = []
    held = 0
    for batch in batches:
        # A shard may end only where the hash changes.
        cuts = np.flatnonzero(np.diff(batch["hash"].to_numpy())) + 1
        volume = np.cumsum(batch["bytes"].map(len).to_numpy())
        done = 0
        for cut in cuts:
            if held + volume[cut - 1] - (volume[done - 1] if done else 0) >= SHARD_BYTES:
                yield kept(pd.concat([*waiting, batch.iloc[done:cut]]))
                waiting, held, done = [], 0, cut
        waiting.append(batch.iloc[done:])
        held += int(volume[-1] - (volume[done - 1] if done else 0)) if len(volume) else 0
    if waiting:
        yield kept(pd.concat(waiting))


def covered(places: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` strings the (start, size) ``places`` hold."""
    marks = np.zeros(size + 1, dtype=np.int64)
    for p in places:
        marks[p["start"]] += 1
        marks[p["start"] + p["size"]] -= 1
    return np.cumsum(marks[:-1]) > 0


def repeated_bytes(data: bytes, places: np.ndarray | None) -> np.ndarray:
    """Which bytes of ``data`` lie in a repeated string that isn't kept."""
    if places is None:
        return np.zeros(len(data), dtype=bool)
    repeated, kept = ([p for p in places if p["kept"] == k] for k in (False, True))
    dropped = np.flatnonzero(covered(repeated, len(data)) & ~covered(kept, len(data)))
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    marks[dropped] += 1
    marks[dropped + SPAN] -= 1
    return np.cumsum(marks[:-1]) > 0


def map_repeats(documents: DataFrame, use: Callable[[bytes, np.ndarray], tuple], fields: str) -> DataFrame:
    """(doc_id, ``fields``) of every row of ``documents``: ``use`` of its bytes and which of them are repeated."""
    rows = keyed(documents)
    key = ["doc", "version"]
    filed = filed_stretches(rows)
    differ = (F.min("digest") != F.max("digest")) | (F.max("times") > 1)
    often = filed.groupBy("hash").agg(F.sum("times").alias("n"), differ.alias("differ")).where("n > 1").drop("n")
    repeated = stored(filed.drop("times").join(often, "hash"), "repeated-stretches")
    firsts = repeated.groupBy("hash", "digest", "differ").agg(F.min(F.struct(*key, "start", "size")).alias("first"))
    firsts = stored(firsts.select("hash", "differ", "first.*"), "first-stretches")
    unclear = firsts.where("differ").groupBy(*key).agg(F.collect_list(F.struct("hash", "start", "size")).alias("places"))
    shards = collected(rows.select(*key, "text").join(unclear, key)).repartition("hash").sortWithinPartitions("hash")
    sorted_out = shards.mapInPandas(kept_in_shards, "doc long, version long, start int, size int")
    kept = firsts.where("not differ").select(*key, "start", "size").union(sorted_out)
    marks = repeated.select(*key, "start", "size", F.lit(False).alias("kept")).union(kept.withColumn("kept", F.lit(True)))
    marked = marks.groupBy(*key).agg(F.collect_list(F.struct("start", "size", "kept")).alias("places"))

    @F.pandas_udf(fields)
    def used(texts: pd.Series, marked_places: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, marked_places):
            data = text.encode()
            out.append(use(data, repeated_bytes(data, places)))
        return pd.DataFrame(out, columns=[f.split()[0] for f in fields.split(", ")])

    return rows.join(marked, key, "left").select("doc_id", used("text", "places").alias("found")).select("doc_id", "found.*")


def find_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``documents`` (doc_id, text).

    Documents are ordered by doc_id, null ones last. Null and empty texts have no
    bytes. Rows with equal doc_id and text count as one document and get the same
    result; other columns are ignored.
    """
    def summary(data: bytes, removed: np.ndarray) -> tuple[int, int, int, str]:
        rest = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()
        runs = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        return len(data), int(removed.sum()), runs, hashlib.sha256(rest).hexdigest()

    return map_repeats(documents, summary, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with repeated bytes removed; a character that loses a byte is dropped."""
    def rest(data: bytes, removed: np.ndarray) -> tuple[str]:
        return (np.frombuffer(data, dtype=np.uint8)[~removed].tobytes().decode(errors="ignore"),)

    return map_repeats(documents, rest, "text string")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return find_repeats(read_table(spark, data_dir, "documents"))
