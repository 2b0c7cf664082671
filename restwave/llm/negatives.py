"""Hard negatives for training embeddings: close vectors of another label.

Scores are inner products of whole numbers, so they are exact and ties are real. The
components of several vectors are made non-negative and laid side by side in one wide
number. One multiplication per component of an anchor then serves all of them, and each
score is cut out of the sum again. Wide numbers are doubles, which are exact up to 53
bits and have the fastest matrix product; components too large for that are multiplied
as numbers of any length.

Anchors are compared with all vectors in blocks, first to find each anchor's positives,
then to find the negatives that lie in a share of each positive's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restwave.llm.common import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these hundredths of the positive's.
LOWEST, HIGHEST = 50, 95

ANCHORS_IN_BLOCK = 256
VECTORS_IN_BLOCK = 8192
EXACT_BITS = 53
BLOCK = "ids array<long>, labels array<long>, parts array<long>, scores array<long>"
LONG = np.iinfo(np.int64)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, parts) of the complete ``vectors``, each component times ``scale``, rounded down."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    return vectors.where(complete).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(x * scale)).alias("parts"),
    )


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (vec_id, label, parts, scores) as rows of up to ``size`` vectors; shorter ones are filled up with zeros."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                columns = [part["vec_id"].to_pylist(), part["label"].to_pylist(), matrix(part["parts"]).ravel(), matrix(part["scores"]).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64())) for c in columns], ["ids", "labels", "parts", "scores"])

    return rows.select("vec_id", "label", "parts", "scores").mapInArrow(packed, BLOCK)


def matrix(lists: pa.ListArray) -> np.ndarray:
    """The ``lists`` of whole numbers as rows of equal length."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(sizes, default=0)), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``anchors`` with each of ``others``, kept within the range of 64 bits."""
    size, width = len(others), min(anchors.shape[1], others.shape[1])
    anchors, others = anchors[:, :width], others[:, :width]
    if not width or not size:
        return np.zeros((len(anchors), size), dtype=np.int64)
    largest = max(abs(int(f(x))) for x in (anchors, others) for f in (np.min, np.max))
    fits = 4 * width * largest**2 < 1 << EXACT_BITS
    if not fits:
        anchors, others = anchors.astype(object), others.astype(object)
    low, other_low = anchors.min(), others.min()
    raised, others = anchors - low, others - other_low
    bits = max(int(width * int(raised.max()) * int(others.max())).bit_length(), 1)
    fields = EXACT_BITS // bits if fits else 8
    filled = np.concatenate([others, np.zeros((-size % fields, width), dtype=others.dtype)])
    wide = sum(filled[k::fields] * (1 << bits * k) for k in range(fields))
    if fits:
        sums = (raised.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    else:
        sums = raised @ wide.T
    scores = np.stack([sums >> bits * k & (1 << bits) - 1 for k in range(fields)], axis=2).reshape(len(anchors), -1)[:, :size]
    scores = scores + low * others.sum(axis=1) + other_low * anchors.sum(axis=1)[:, None]
    return scores if fits else np.clip(scores, LONG.min, LONG.max).astype(np.int64)


def share(scores: np.ndarray, hundredths: int) -> np.ndarray:
    """The given share of ``scores``, rounded down, without leaving 64 bits."""
    return scores // 100 * hundredths + scores % 100 * hundredths // 100


def compared(anchors: DataFrame, others: DataFrame, take: int, same_label: bool, bounds: tuple[int, int] | None = None) -> DataFrame:
    """(anchor, place, other, score): for each block of ``others``, each anchor's first ``take`` by score, then id.

    With ``bounds``, they are chosen for each of the anchor's scores (place) within that share of it.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, parts, scores, other_ids, other_labels, other_parts = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                order = np.argsort(other_ids, kind="stable")
                other_ids, other_labels, other_parts = other_ids[order], other_labels[order], other_parts.reshape(len(order), -1)[order]
                parts, scores = parts.reshape(len(ids), -1), scores.reshape(len(ids), -1)
                for label in np.unique(labels):
                    own = np.flatnonzero(labels == label)
                    rest = (other_labels == label) == same_label
                    yield from chosen(ids[own], parts[own], scores[own], other_ids[rest], other_parts[rest])

    def chosen(ids: np.ndarray, parts: np.ndarray, scores: np.ndarray, other_ids: np.ndarray, other_parts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = products(parts, other_parts)
        order = np.argsort(~found, axis=1, kind="stable")
        found = np.take_along_axis(found, order, axis=1)
        # An anchor is no positive of its own, so one more is looked at.
        reach = np.arange(take + same_label)
        for place in range(scores.shape[1] if bounds else 1):
            if bounds:
                least, most = -share(-scores[:, place], bounds[0]), share(scores[:, place], bounds[1])
            else:
                least, most = np.full(len(ids), LONG.min), np.full(len(ids), LONG.max)
            at = (found > most[:, None]).sum(axis=1)[:, None] + reach
            there = at < found.shape[1]
            row, column = np.nonzero(there)
            at = at[row, column]
            score, other = found[row, at], other_ids[order[row, at]]
            good = (score >= least[row]) & ~(same_label & (other == ids[row]))
            columns = [ids[row], np.full(len(row), place), other, score]
            yield pa.RecordBatch.from_arrays([pa.array(c[good], pa.int64()) for c in columns], ["anchor", "place", "other", "score"])

    pairs = anchors.crossJoin(others.select(*[F.col(c).alias(f"other_{c}") for c in ("ids", "labels", "parts")]))
    return pairs.mapInArrow(best, "anchor long, place long, other long, score long")


def first_of_all(found: DataFrame, take: int) -> DataFrame:
    """The first ``take`` rows by score, then id, of each anchor and place of ``found``, ranked from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, bounds: tuple[int, int] = (LOWEST, HIGHEST)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    ``is_anchor`` selects the anchors by vec_id and label. An anchor's positives are the
    closest other vectors of its label; a positive's negatives are the closest vectors of
    other labels whose score is between ``bounds`` hundredths of the positive's. Equal
    scores are ordered by vec_id. Anchors without positives and positives without negatives
    have no rows. Rows with a null id, label or vector, or a component that is null or not
    finite, are left out. Missing components count as zero, scores beyond 64 bits as the
    nearest number of 64 bits. Of anchors with one id, the one with the least label and
    vector counts; other rows with one id count singly. Other columns are ignored.
    """
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    none = F.array().cast("array<long>")
    blocks = stored(in_blocks(rows.withColumn("scores", none), VECTORS_IN_BLOCK), "vector-blocks")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("least")).select("vec_id", "least.*")
    anchors = stored(anchors, "anchors")
    near = first_of_all(compared(in_blocks(anchors.withColumn("scores", none), ANCHORS_IN_BLOCK), blocks, positives, True), positives)
    near = stored(near.select("anchor", (F.col("rank") - 1).cast("long").alias("place"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    in_order = F.array_sort(F.collect_list(F.struct("place", "positive_score")))
    scores = near.groupBy("anchor").agg(F.transform(in_order, lambda x: x["positive_score"]).alias("scores")).withColumnRenamed("anchor", "vec_id")
    far = first_of_all(compared(in_blocks(anchors.join(scores, "vec_id"), ANCHORS_IN_BLOCK), blocks, negatives, False, bounds), negatives)
    return far.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
