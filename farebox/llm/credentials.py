"""Secrets in text, with the parts of a credential linked to each other.

Some secrets are told by their form alone: a value assigned to a name such as
``password``, an access key identifier, a long run of hexadecimal digits. Others
are weak evidence on their own: a user name, a service address, a run of mixed
letters and digits. These are reported only where complementary parts stand
close to each other: intervals around identifiers, secrets and addresses are
joined within each document, and what finds no partner is dropped.

All steps are built-in column functions over one row at a time, so nothing is
shuffled and the scan runs where the text is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A name that someone signs in with, and an address of a service.
IDENTIFIER = r"""(?i:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]{3,}"""
ENDPOINT = r"(?i:https?|s3|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
#: Letters and digits mixed in one run of 20 or more.
UNLABELLED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

KINDS = ["assign", "access", "hex", "identifier", "endpoint", "unlabelled"]
MIN_ASSIGNED = 8
#: Characters between parts that may still belong together.
SCOPE = 300

_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0, min_length: int = 1) -> Column:
    """Spans of all matches whose ``value_group`` has ``min_length`` characters, in code points.

    The text between the matches and the matches themselves, in turn, add up to their positions.
    """
    expression = F.lit(pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, expression, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, expression, F.lit(value_group)), F.length).alias("value"),
    )
    rank = F.lit(KINDS.index(kind))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        found = F.array(F.struct(start.alias("start"), rank.alias("rank"), end.alias("end")))
        long_enough = F.coalesce(part["value"], F.lit(0)) >= min_length
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(lengths, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _near(spans: Column, others: Column, scope: int) -> Column:
    """Those of ``spans`` with one of ``others`` within ``scope`` characters."""
    return F.filter(
        spans, lambda s: F.exists(others, lambda o: (o["start"] <= s["end"] + scope) & (s["start"] <= o["end"] + scope))
    )


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def find_credentials(docs: DataFrame, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with two more columns: ``base_spans`` and ``credential_spans``.

    Both hold spans as ``start, rank, end`` (code points, end exclusive; ``rank``
    is the position in ``KINDS``) in ascending order. ``base_spans`` are those told
    by form; ``credential_spans`` also have the linked parts. A secret without a
    label is reported with an identifier or an address in ``scope``, an identifier
    with any secret in scope, an address with both. A null text has no spans.
    Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("doc"),
        _matches(text, ASSIGN, "assign", 2, MIN_ASSIGNED).alias("assign"),
        _matches(text, ACCESS, "access").alias("access"),
        _matches(text, HEX, "hex").alias("hex"),
        _matches(text, IDENTIFIER, "identifier").alias("names"),
        _matches(text, ENDPOINT, "endpoint").alias("addresses"),
    )
    base = F.array_sort(F.concat("assign", "access", "hex"))
    partners = F.concat("names", "access", "addresses")
    loose = F.when(F.size(partners) > 0, _matches(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")), UNLABELLED, "unlabelled"))
    rows = rows.withColumn("base", base).withColumn("loose", F.coalesce(loose, F.array().cast(_SPAN)))
    rows = rows.withColumn("loose", _near(_apart(F.col("loose"), F.concat("base", "names", "addresses")), partners, scope))
    secrets = F.concat("assign", "hex", "loose")
    rows = rows.withColumn("linked_names", _near(_apart(F.col("names"), F.col("base")), secrets, scope))
    identifiers = F.concat("linked_names", "access")
    rows = rows.withColumn("linked_addresses", _near(_near(F.col("addresses"), secrets, scope), identifiers, scope))
    spans = F.array_sort(F.concat("base", "linked_names", "linked_addresses", "loose"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("base_spans", "credential_spans")]
    return rows.select(*kept, F.col("base").alias("base_spans"), spans.alias("credential_spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``spans`` replaced by ``mark``; ``spans`` are in ascending order."""

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, cut).otherwise(text)
