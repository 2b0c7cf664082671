"""Personal data in texts: exact patterns, and candidates scored by boosted trees.

E-mail addresses, IP addresses, card and phone numbers that keep the exact form
are always reported. Broad generators also propose anything that resembles
them, overlaps included: national telephone numbers and disguised addresses, but
also dates, versions and order numbers. Boosted trees score these candidates by
format and by the words before them. They learn from generated examples of both
sorts, never from the exact patterns, which know nothing of such forms. The
threshold is calibrated on examples held out from learning, so that at every score
from it upwards at least ``precision`` of them are personal data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.boosting import Tree, fit_trees, score_column, tree_scores
from restwave.llm.common import let, read_table, stored, text_or_empty
from restwave.llm.personal_examples import labelled_examples
from restwave.llm.spans import SPANS, carried, count_kind, in_runs, listed, match_spans, near, overlaps_any

KINDS = ["email", "ip", "card", "phone", "likely"]
EMAIL, IP, CARD, PHONE, LIKELY = range(5)

# A match may start inside a run of its characters only where the last match ended.
EMAIL_PATTERN = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

MAIL_LIKE = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[\[(](?i:at)[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)[A-Za-z0-9-]++)*+"
NUMBER_LIKE = r"[+(]?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+"
# Words that announce a contact or a record, with up to two short words between them and the candidate.
CUES = r"(?i)(?<![a-z])(?:phone|telefono|teléfono|telefon|tel|tél|call|ll[aá]m\w*|appel\w*|ruf|reach|fax|mobile?|cell|card|visa|e-?mail|contact|kontakt)(?![a-z])(?:\W{1,3}\w{1,6}){0,2}\W{0,3}$"
RECORD_CUES = r"(?i)(?<![a-z])(?:order|invoice|ref|ticket|id|serial|version|build|isbn|bestellung|rechnung|pedido|factura|commande|facture)(?![a-z])(?:\W{1,3}\w{1,6}){0,2}\W{0,3}$"
CUE_REACH = 24
DATE_LIKE = r"^(?:(?:19|20)[0-9]{2}([-.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])|(?:0[1-9]|[12][0-9]|3[01])([-.])(?:0[1-9]|1[0-2])\2(?:19|20)[0-9]{2})(?![0-9])"
FEATURES = [f"f{i}" for i in range(19)]

DEFAULT_PRECISION = 0.95


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(digit: Column, i: Column) -> Column:
        once = digit.try_cast("int")
        return F.when(i % 2 == 0, once).when(once > 4, once * 2 - 9).otherwise(once * 2)

    values = F.transform(F.split(F.reverse(number), "(?<=.)(?=.)"), worth)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def exact_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers that keep the exact form."""
    def small_parts(s: Column) -> Column:
        return F.forall(F.split(s["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))

    def is_card(s: Column) -> Column:
        return F.length(digits(s["value"])).between(12, 19) & passes_luhn(digits(s["value"]))

    return F.concat(
        match_spans(text, EMAIL_PATTERN, EMAIL),
        F.filter(match_spans(text, IP_PATTERN, IP), small_parts),
        F.filter(match_spans(text, CARD_PATTERN, CARD), is_card),
        F.filter(match_spans(text, PHONE_PATTERN, PHONE), lambda s: F.length(digits(s["value"])).between(9, 15)),
    )


def candidate_features(span: Column, before: Column) -> list[Column]:
    """Yes/no questions about a candidate's format and the text before it."""
    value = span["value"]
    number = digits(value)
    size = F.length(number)
    return [
        value.contains("@"),
        value.rlike(r"(?i)[\[(](?:at|dot)[\])]"),
        value.rlike(r"^(?:\+|00)"),
        value.rlike(r"^\([0-9]{2,5}\)"),
        value.contains("-") | value.contains(" "),
        value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"),
        size >= 9,
        size >= 12,
        size >= 16,
        size > 19,
        (size > 0) & passes_luhn(number),
        before.rlike(CUES),
        before.rlike(RECORD_CUES),
        before.rlike(r"[A-Za-z0-9_]$"),
        value.rlike(DATE_LIKE),
        value.rlike(r"^\(?[0-9]{3}(?:\)\x20?|[\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"),
        value.rlike(r"^\(?0[0-9]"),
        value.rlike(r"^[0-9]+(?:\.[0-9]+)+$"),
        value.rlike(r"(?i)(?:\.|[\[(]dot[\])]\x20?)[a-z]{2,}$"),
    ]


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base`` (exact spans) and ``candidates`` (spans, features, overlap with base)."""
    text = text_or_empty()

    def described(span: Column, around: Column) -> Column:
        start = F.greatest(F.lit(0), span["start"] - CUE_REACH)
        before = F.substring(around["text"], start - around["start"] + 1, span["start"] - start)
        features = candidate_features(span, before)
        return F.struct(
            span.alias("span"),
            overlaps_any(span, around["base"]).alias("exact"),
            *[f.alias(name) for f, name in zip(features, FEATURES)],
        )

    def described_run(run: Column) -> Column:
        starts = F.transform(run, lambda s: s["start"])
        first = F.greatest(F.lit(0), F.array_min(starts) - CUE_REACH)
        around = F.struct(
            first.alias("start"),
            F.substring(text, first + 1, F.array_max(starts) - first).alias("text"),
            near(run, F.col("base")).alias("base"),
        )
        return let(around, lambda a: F.transform(run, lambda s: described(s, a)))

    proposed = F.concat(match_spans(text, MAIL_LIKE, LIKELY), match_spans(text, NUMBER_LIKE, LIKELY))
    return documents.withColumn("base", exact_spans(text)).withColumn(
        "candidates", F.flatten(F.transform(in_runs(proposed), described_run))
    )


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees and the score from which a candidate counts as personal data."""

    trees: list[Tree]
    threshold: float


def fit_candidates(spark: SparkSession, precision: float = DEFAULT_PRECISION) -> CandidateModel | None:
    """Model of the generated examples; None if no score level reaches ``precision``.

    Exact matches among them are left out, since they are reported without a score.
    """
    rows = [{"text": text, "personal": personal, "held_out": held_out} for text, personal, held_out in labelled_examples()]
    examples = F.from_json(F.lit(json.dumps(rows)), "array<struct<text:string,personal:boolean,held_out:boolean>>")
    counts = (
        with_candidates(spark.range(1).select(F.inline(examples)))
        .select("personal", "held_out", F.explode("candidates").alias("c"))
        .where(~F.col("c.exact"))
        .groupBy("held_out", *[F.col(f"c.{name}").alias(name) for name in FEATURES])
        .agg(F.sum(F.col("personal").cast("long")).alias("yes"), F.count(F.lit(1)).alias("n"))
        .orderBy("held_out", *FEATURES)
        .collect()
    )
    patterns = np.array([[bool(r[name]) for name in FEATURES] for r in counts], dtype=int)
    yes, n = (np.array([r[c] for r in counts], dtype=float) for c in ("yes", "n"))
    held_out = np.array([r["held_out"] for r in counts])
    trees = fit_trees(patterns[~held_out], yes[~held_out], (n - yes)[~held_out])
    threshold = calibrate(tree_scores(trees, patterns[held_out]), yes[held_out], n[held_out], precision)
    return None if threshold is None else CandidateModel(trees, threshold)


def calibrate(scores: np.ndarray, yes: np.ndarray, n: np.ndarray, precision: float) -> float | None:
    """Lowest score from which every level up holds at least ``precision`` true candidates."""
    threshold = None
    for level in np.unique(scores.round(6))[::-1]:
        at = scores.round(6) == level
        if yes[at].sum() < precision * n[at].sum():
            break
        threshold = float(level)
    return threshold


def likely_spans(model: CandidateModel | None) -> Column:
    """Spans of the candidates outside exact matches that reach the model's threshold."""
    if model is None:
        return F.array().cast(SPANS)

    def accepted(c: Column) -> Column:
        return ~c["exact"] & (score_column(model.trees, [c[name] for name in FEATURES]) >= model.threshold - 1e-5)

    return F.transform(F.filter("candidates", accepted), lambda c: c["span"])


def find_personal_data(documents: DataFrame, precision: float = DEFAULT_PRECISION) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its ``base`` and ``likely`` spans.

    A null text counts as empty and has no spans. Rows that repeat, also with a
    repeated or null doc_id, are scanned separately and all kept. Other columns
    are ignored.
    """
    found = with_candidates(documents.select("doc_id", "text")).select("doc_id", "base", "candidates")
    found = stored(found, "personal-data")
    return found.select("doc_id", "base", likely_spans(fit_candidates(found.sparkSession, precision)).alias("likely"))


def redact(documents: DataFrame, mark: str = "[removed]", precision: float = DEFAULT_PRECISION) -> DataFrame:
    """``documents`` with ``mark`` in place of all personal data in ``text``.

    Exact and likely spans that overlap are replaced together, by one mark. All
    rows and columns stay; a null text stays null.
    """
    model = fit_candidates(documents.sparkSession, precision)
    found = documents.select(F.struct("*").alias("row"), "text")
    found = with_candidates(found).withColumn("spans", F.array_sort(F.concat("base", likely_spans(model))))
    clean = F.when(F.size("spans") > 0, without_spans(F.col("text"), F.col("spans"), mark)).otherwise(F.col("text"))
    return found.select(
        *[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    )


def without_spans(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` for each run of overlapping ``spans``, which are ordered by start."""
    def clean(run: Column, at: Column) -> Column:
        piece = F.substring(text, at + 1, F.array_max(F.transform(run, lambda s: s["start"])) - at)

        def step(before: Column, done: Column, s: Column) -> Column:
            gap = F.substring(before, done["at"] - at + 1, s["start"] - done["at"])
            joined = F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(gap, F.lit(mark))))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), joined.alias("parts"))

        start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))
        return let(piece, lambda p: F.aggregate(run, start, lambda done, s: step(p, done, s), lambda done: F.array_join(done["parts"], "")))

    def joined_runs(runs: Column) -> Column:
        ends = carried(runs, lambda at, run: F.greatest(at, F.array_max(F.transform(run, lambda s: s["end"]))))
        return let(
            ends,
            lambda e: F.concat(
                F.array_join(F.transform(runs, lambda run, i: clean(run, e[i])), ""),
                F.substring(text, F.element_at(e, -1) + 1, F.length(text)),
            ),
        )

    return let(in_runs(spans), joined_runs)


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is the digest of the exact spans alone, ``spans`` lists all of
    them, likely ones included.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in (EMAIL, IP, CARD, PHONE)],
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("base", "likely"), KINDS).alias("spans"),
    )
