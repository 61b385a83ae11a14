"""Quality rules: counts of words, signs and repetitions, and lines that a host repeats across documents.

Menus, notices and other boilerplate stand in many documents of one host. Lines
are normalised and hashed, and for each host and line the different documents
are counted. Lines in more documents than the limit are to be removed, and a
document that has little left without them is rejected.

Text is read once. What is kept of it for the count across documents is a hash
and a length for each line, so shuffles do not grow with the length of texts.
Copies of one text count as one document: they are for duplicate removal, and
would otherwise make every one of their lines look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize

_GAP = r"[\x20\x09-\x0D]+"
_SIGNS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate in more documents of its host than this.
MAX_LINE_DOCUMENTS = 20
#: A line of fewer characters can recur by chance, and must also be in more than this part of its host's documents.
LONG_LINE_CHARS = 30
MAX_LINE_PERCENT = 5
#: A document is depleted with a smaller part of its line characters left.
MIN_LEFT_PERCENT = 30


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text has twice or more."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("i"))))

    def starts(sorted_windows: Column) -> Column:
        def repeated(w: Column, k: Column) -> Column:
            before, after = F.get(sorted_windows, k - 1), F.get(sorted_windows, k + 1)
            return F.coalesce(before["hash"] == w["hash"], F.lit(False)) | F.coalesce(after["hash"] == w["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(sorted_windows, repeated), lambda w: w["i"]))

    def covered(found: Column) -> Column:
        # A window adds the words up to the next one, three at most.
        return F.aggregate(
            found,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n")),
            lambda s: s["n"],
        )

    def bound(value: Column, use) -> Column:
        """``use(value)`` with ``value`` worked out once."""
        return F.transform(F.array(value), use)[0]

    some = bound(windows, lambda w: F.size(F.array_distinct(w)) < F.size(w))
    count = bound(placed, lambda p: bound(starts(p), covered))
    return F.when(F.size(words) < 4, 0).when(some, count).otherwise(0)


def line_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = MAX_LINE_DOCUMENTS,
    max_percent: float = MAX_LINE_PERCENT,
    long_line_chars: int = LONG_LINE_CHARS,
    min_left_percent: float = MIN_LEFT_PERCENT,
) -> DataFrame:
    """Counts and a verdict for each document, one row per input row.

    Columns: ``id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_lines`` (numbers of the lines to remove,
    from 0), ``left_chars`` and ``kept``. A null text counts as empty and fails for
    want of words; documents without a host are taken as one host.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n", -1)
    read = docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).cast("string").alias("host"),
        F.xxhash64(text).alias("text_hash"),
        _words(text).alias("words"),
        F.length(F.regexp_replace(text, _GAP, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SIGNS, ""))).alias("n_symbols"),
        F.filter(lines, lambda x: F.length(F.trim(F.translate(x, "\t\x0b\x0c\r", "    "))) > 0).alias("lines"),
        F.transform(
            F.split(F.regexp_replace(F.regexp_replace(F.lower(text), r"[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " "), "\n", -1),
            lambda x: F.struct(F.xxhash64(F.trim(x)).alias("hash"), F.length(F.trim(x)).alias("chars")),
        ).alias("normal"),
    )
    counted = materialize(
        read.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "host",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.col("word_chars").cast("long").alias("word_chars"),
            F.col("n_symbols").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            "normal",
        )
    )
    distinct = counted.groupBy("host", "text_hash").agg(F.first("normal").alias("normal"))
    limits = distinct.groupBy(F.col("host").alias("of")).agg(
        (F.count(F.lit(1)) * max_percent / 100).alias("short_limit")
    )
    frequent = (
        distinct.select("host", F.explode(F.array_distinct(F.filter("normal", lambda x: x["chars"] > 0))).alias("line"))
        .groupBy(F.col("host").alias("at"), F.col("line.hash").alias("hash"))
        .agg(F.count(F.lit(1)).alias("documents"), F.first("line.chars").alias("chars"))
        .where(F.col("documents") > max_documents)
    )
    boilerplate = (F.col("chars") >= long_line_chars) | (F.col("documents") > F.col("short_limit"))
    frequent = frequent.join(limits, F.col("at").eqNullSafe(F.col("of"))).where(boilerplate).select("at", "hash")
    placed = counted.select("row", "host", F.posexplode("normal").alias("line_no", "line"))
    removed = (
        placed.join(frequent, F.col("host").eqNullSafe(F.col("at")) & (F.col("line.hash") == F.col("hash")), "left_semi")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"), F.sum("line.chars").alias("removed_chars"))
    )
    chars = F.aggregate("normal", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = chars - F.coalesce("removed_chars", F.lit(0))
    return counted.join(removed, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        left.alias("left_chars"),
        (~base_failed & (100 * left >= min_left_percent * chars)).alias("kept"),
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """``text`` without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed_lines, i)), "\n")
