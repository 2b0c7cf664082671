"""Removal of passages that occur earlier, found through fixed blocks of words.

Every document is cut into blocks of ``BLOCK`` words. A window of twice that length holds
a whole block wherever it stands, so a window that repeats meets a block of its other
occurrence. The blocks are therefore the index, and the ``BLOCK`` words from every place
on are looked up in it. Hits are extended to all windows around them; these are compared
by digest, and neighbouring repeated windows join to maximal repeats.

Nearly all look-ups miss, and there is one for each word of the corpus. So they travel as
packed arrays: each task deals the hashes of a block of texts to buckets, with a few
bytes for each. Within a block of texts equal hashes are settled at once and one of them
travels, so that a passage found everywhere is no burden for the task that gets it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.blocks import text_blocks
from restwave.llm.common import read_table, stored
from restwave.llm.repeats import keyed

BLOCK = 10
WINDOW = 2 * BLOCK
TEXT_BYTES = 1 << 23
KNOWN_WORDS = 1 << 20

MIXER = np.random.default_rng(12).integers(1, 1 << 63, size=4, dtype=np.uint64) | np.uint64(1)

# Places dealt to one bucket: for each document its keys and number of places, then the places
# of all in turn and their digests. Places without digests are settled.
PACKED = "bucket int, doc binary, version binary, sizes binary, places binary, digests binary"
FOUND = "doc long, version long, places array<int>"


class WordHashes(dict):
    """64-bit hashes of words, kept for the words met lately."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all ``texts`` in turn, and the number of words of each."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        # Bytes are split at the space and the control characters from tab to carriage return alone.
        words = [text.encode().split() for text in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        return np.fromiter((self[w] for text in words for w in text), np.uint64, sizes.sum()), sizes


def window_hashes(words: np.ndarray, width: int, mixer: int = 0) -> np.ndarray:
    """Hash of the ``width`` words from each place on."""
    out = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        out = out * MIXER[mixer] + words[k : k + len(out)]
    out ^= out >> np.uint64(32)
    out *= MIXER[mixer + 1]
    return out ^ (out >> np.uint64(29))


def steps(values: np.ndarray) -> bytes:
    """Whole numbers as steps from one to the next, byte by byte: small steps leave rows of zeros, which compress."""
    return np.diff(values.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def dealt(bucket: np.ndarray, doc: np.ndarray, version: np.ndarray, place: np.ndarray, digest: np.ndarray | None) -> pa.RecordBatch:
    """Places, ordered by document, as a packed row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket, doc, version, place = (c[order] for c in (bucket, doc, version, place))
    digest = None if digest is None else digest[order]
    changed = np.diff(bucket, prepend=-1) != 0
    heads = np.flatnonzero(changed)
    docs = np.flatnonzero(changed | (np.diff(doc, prepend=0) != 0) | (np.diff(version, prepend=0) != 0))
    rows = []
    for a, b in zip(heads, np.append(heads[1:], len(bucket))):
        own = docs[np.searchsorted(docs, a) : np.searchsorted(docs, b)]
        sizes = np.diff(np.append(own, b))
        packed = [steps(c) for c in (doc[own], version[own], sizes, place[a:b])]
        rows.append((int(bucket[a]), *packed, b"" if digest is None else digest[a:b].tobytes()))
    columns = list(zip(*rows)) or [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 5])], PACKED.replace(",", "").split()[::2])


def received(rows: pa.Table, digest: type | np.dtype) -> tuple[np.ndarray, ...]:
    """Document, version, place and digest of all places in the packed ``rows``."""
    empty = np.empty(0, dtype=np.int64)
    sizes, docs, versions, places = (np.concatenate([empty, *map(from_steps, rows[c].to_pylist())]) for c in ("sizes", "doc", "version", "places"))
    return np.repeat(docs, sizes), np.repeat(versions, sizes), places, np.frombuffer(b"".join(rows["digests"].to_pylist()), dtype=digest)


def home(doc: np.ndarray, version: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket where the settled places of a document meet."""
    mixed = (doc ^ version).view(np.uint64) * MIXER[0] >> np.uint64(32)
    return (mixed % np.uint64(buckets)).astype(np.int64)


def settle(packed: DataFrame, digest: type | np.dtype, choose: Callable[..., np.ndarray], buckets: int) -> DataFrame:
    """(doc, version, places): places that came settled, and those that ``choose`` picks in each bucket."""
    def of_bucket(rows: pa.Table) -> pa.Table:
        undecided = pc.greater(pc.binary_length(rows["digests"]), 0)
        doc, version, place, digests = received(rows.filter(undecided), digest)
        chosen = np.sort(choose(doc, version, place, digests))
        doc, version, place = doc[chosen], version[chosen], place[chosen]
        found = pa.Table.from_batches([dealt(home(doc, version, buckets), doc, version, place, None)])
        return pa.concat_tables([found, rows.filter(pc.invert(undecided))])

    def of_documents(rows: pa.Table) -> pa.Table:
        doc, version, place, _ = received(rows, digest)
        order = np.lexsort((place, version, doc))
        doc, version, place = doc[order], version[order], place[order]
        heads = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(version) != 0))[: len(doc)])
        places = pa.ListArray.from_arrays(pa.array(np.append(heads, len(doc)), pa.int32()), pa.array(place, pa.int32()))
        return pa.table([pa.array(doc[heads]), pa.array(version[heads]), places], ["doc", "version", "places"])

    return packed.groupBy("bucket").applyInArrow(of_bucket, PACKED).groupBy("bucket").applyInArrow(of_documents, FOUND)


def in_groups(digest: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of equal digests start in ``order``, and their sizes."""
    ranked = digest[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(order)])
    return heads, np.diff(np.append(heads, len(order)))


def block_hits(documents: DataFrame, buckets: int) -> DataFrame:
    """(doc, version, places) where ``BLOCK`` words start that also stand elsewhere, at least once as a fixed block."""
    def look_ups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for block in text_blocks(batches, size=TEXT_BYTES):
            words, sizes = known.of(block["text"].to_pylist())
            hashes = window_hashes(words, BLOCK)
            owner = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
            place = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[owner]
            at = np.flatnonzero((place + BLOCK <= sizes[owner]) & (sizes[owner] >= WINDOW))
            # Fixed blocks come first, so that one of them stands for the others of its hash.
            at = at[np.argsort(place[at] % BLOCK != 0, kind="stable")]
            order = np.argsort(hashes[at], kind="stable")
            heads, size = in_groups(hashes[at], order)
            doc, none = block["doc"].to_numpy(), np.zeros(len(sizes), dtype=np.int64)
            for sent, settled in ((np.sort(at[order[heads]]), False), (np.sort(at[order[np.repeat(size > 1, size)]]), True)):
                own = owner[sent]
                bucket = home(doc[own], none[own], buckets) if settled else (hashes[sent] % np.uint64(buckets)).astype(np.int64)
                yield dealt(bucket, doc[own], none[own], place[sent], None if settled else (hashes[sent] >> np.uint64(32)).astype(np.uint32))

    def shared(doc: np.ndarray, version: np.ndarray, place: np.ndarray, digest: np.ndarray) -> np.ndarray:
        order = np.argsort(digest, kind="stable")
        heads, size = in_groups(digest, order)
        fixed = np.add.reduceat(place[order] % BLOCK == 0, heads, dtype=np.int64) if len(heads) else size
        return order[np.repeat((size > 1) & (fixed > 0), size)]

    return settle(documents.select("doc", "text").mapInArrow(look_ups, PACKED), np.uint32, shared, buckets)


DIGEST = np.dtype([("a", "<u8"), ("b", "<u4")])


def later(doc: np.ndarray, version: np.ndarray, place: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which windows are equal to one that starts earlier."""
    order = np.lexsort((place, version, doc, digest["b"], digest["a"]))
    heads, size = in_groups(digest, order)
    first = np.repeat(order[heads], size)
    return order[(doc[order] != doc[first]) | (version[order] != version[first]) | (place[order] != place[first])]


def repeated_windows(documents: DataFrame, buckets: int) -> DataFrame:
    """(doc, version, places) where windows start that also start earlier, looked for around the ``hits`` of each document."""
    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for block in text_blocks(batches, size=TEXT_BYTES):
            words, sizes = known.of(block["text"].to_pylist())
            begins = np.cumsum(sizes) - sizes
            hits = block["hits"]
            own = np.repeat(np.arange(len(sizes)), np.diff(hits.offsets.to_numpy()))
            hit = begins[own] + hits.flatten().to_numpy()
            first, last = np.maximum(hit - BLOCK, begins[own]), np.minimum(hit, begins[own] + sizes[own] - WINDOW)
            inside = first <= last
            marks = np.bincount(first[inside], minlength=len(words) + 1) - np.bincount(last[inside] + 1, minlength=len(words) + 1)
            at = np.flatnonzero(np.cumsum(marks) > 0)
            digest = np.empty(len(at), dtype=DIGEST)
            digest["a"], digest["b"] = window_hashes(words, WINDOW)[at], window_hashes(words, WINDOW, 2)[at] >> np.uint64(32)
            owner = np.repeat(np.arange(len(sizes)), sizes)[at]
            doc, version, place = block["doc"].to_numpy()[owner], block["version"].to_numpy()[owner], at - begins[owner]
            settled = np.zeros(len(at), dtype=bool)
            settled[later(doc, version, place, digest)] = True
            bucket = np.where(settled, home(doc, version, buckets), (digest["a"] % np.uint64(buckets)).astype(np.int64))
            yield dealt(bucket[settled], doc[settled], version[settled], place[settled], None)
            yield dealt(bucket[~settled], doc[~settled], version[~settled], place[~settled], digest[~settled])

    return settle(documents.mapInArrow(extended, PACKED), DIGEST, later, buckets)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, removed, kept_text) of every row of ``documents`` (doc_id, text).

    Removed are the words in a window of ``WINDOW`` words that also starts earlier, in a
    document of smaller doc_id or further ahead in the same one. ``removed`` lists the
    maximal runs of them as (start, end) in words; ``kept_text`` joins the other words by
    one space. Null and empty texts have no words. Documents with a null doc_id come last,
    and those with equal ones are ordered by a hash of their text. Rows equal in doc_id
    and text count as one document and get the same result. Other columns are ignored.
    """
    rows = keyed(documents)
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = stored(block_hits(rows, buckets), "block-hits")
    near = rows.select("doc", "version", "text").join(hits.select("doc", F.col("places").alias("hits")), "doc")
    repeats = stored(repeated_windows(near.select("doc", "version", "text", "hits"), buckets), "repeated-windows")
    marked = rows.join(repeats, ["doc", "version"], "left")

    @F.pandas_udf("n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string")
    def without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, places):
            words = text.encode().split()
            marks = np.zeros(len(words) + 1, dtype=np.int64)
            if starts is not None:
                starts = np.unique(starts)
                marks[starts] += 1
                marks[starts + WINDOW] -= 1
            gone = np.cumsum(marks) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()
            kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
            out.append((len(words), int(gone.sum()), [{"start": a, "end": b} for a, b in edges], kept))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "removed", "kept_text"])

    return marked.select("doc_id", without("text", "places").alias("found")).select("doc_id", "found.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what is left."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
