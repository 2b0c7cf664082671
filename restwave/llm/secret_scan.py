"""Secrets in texts: certain patterns, and weak parts that only count together.

Assignments, access identifiers and long hexadecimal strings are reported as
they stand. Other parts of a credential are too common to report alone: an
account name, a random-looking string, a server address. An interval join
links such parts within a scope of ``reach`` code points, and a weak part is
reported only when a complementary part stands in its scope.

Scopes are cut into bins one reach wide, so a join key holds only what fits into
a few hundred characters of one text, however many parts the text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restwave.llm.common import read_table, stored, text_or_empty
from restwave.llm.spans import apart_from, count_kind, listed, match_spans

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
ASSIGN, ACCESS, HEX, IDENTIFIER, SECRET, ENDPOINT = range(6)

ASSIGN_PATTERN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# An access identifier has at least 18 characters, a hexadecimal string 16.
ACCESS_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
IDENTIFIER_PATTERN = (
    r"""(?i:client_?id|access_?key_?id|account_?id|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
)
SECRET_PATTERN = r"[A-Za-z0-9+/_=-]{20,}"
ENDPOINT_PATTERN = r"""(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s"'<>]+"""

MIN_ASSIGNED = 12
DEFAULT_REACH = 200


def find_secrets(documents: DataFrame, reach: int = DEFAULT_REACH) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its ``base`` and ``linked`` spans.

    A null text counts as empty and has no spans. Rows that repeat, also with a
    repeated or null doc_id, are scanned separately and all kept. Other columns
    are ignored. An empty table gives an empty result.
    """
    text = F.col("text")
    scanned = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.concat(
                F.filter(
                    match_spans(text, ASSIGN_PATTERN, ASSIGN),
                    lambda s: F.length(F.regexp_extract(s["value"], ASSIGN_PATTERN, 2)) >= MIN_ASSIGNED,
                ),
                match_spans(text, ACCESS_PATTERN, ACCESS),
                match_spans(text, HEX_PATTERN, HEX),
            ).alias("base"),
            F.concat(
                match_spans(text, IDENTIFIER_PATTERN, IDENTIFIER),
                F.filter(
                    match_spans(text, SECRET_PATTERN, SECRET),
                    lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"),
                ),
                match_spans(text, ENDPOINT_PATTERN, ENDPOINT),
            ).alias("weak"),
        )
    )
    scanned = stored(scanned, "secret-scan")
    linked = link_parts(scanned, reach).groupBy("row").agg(F.collect_list("span").alias("linked"))
    return scanned.join(linked, "row", "left").select(
        "doc_id", "base", F.coalesce("linked", F.filter("base", lambda s: F.lit(False))).alias("linked")
    )


def link_parts(scanned: DataFrame, reach: int) -> DataFrame:
    """Weak spans (row, span) with at most ``reach`` code points between them and a complementary part."""
    new = apart_from(F.col("weak"), F.col("base"))
    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", new)).alias("span"))
    is_secret = F.col("span.kind").isin(ASSIGN, HEX, SECRET)
    secrets = parts.where(is_secret).select(
        "row",
        F.explode(F.sequence(F.floor(F.col("span.start") / reach), F.floor(F.col("span.end") / reach))).alias("bin"),
        F.col("span").alias("secret"),
    )
    partners = parts.where(~is_secret).select(
        "row",
        F.explode(
            F.sequence(F.floor((F.col("span.start") - reach) / reach), F.floor((F.col("span.end") + reach) / reach))
        ).alias("bin"),
        F.col("span").alias("partner"),
    )
    near = (F.col("secret.end") >= F.col("partner.start") - reach) & (F.col("secret.start") <= F.col("partner.end") + reach)
    pairs = secrets.join(partners, ["row", "bin"]).where(near)
    return (
        pairs.select("row", F.explode(F.array("secret", "partner")).alias("span"))
        .where(F.col("span.kind").isin(IDENTIFIER, SECRET, ENDPOINT))
        .distinct()
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``base_sha256`` is the digest of the certain spans alone, ``spans`` lists all
    of them, linked parts included.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        count_kind(F.col("base"), ASSIGN).alias("n_assign"),
        count_kind(F.col("base"), ACCESS).alias("n_access"),
        count_kind(F.col("base"), HEX).alias("n_hex"),
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.concat("base", "linked"), KINDS).alias("spans"),
    )
