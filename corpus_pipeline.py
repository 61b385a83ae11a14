"""From raw documents to token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes each stage's result to the session's shared folder and
reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, credentials, decontamination, near_duplicates, toxicity
from farebox.llm.jobs import tokenizer_file
from farebox.llm.text import share
from farebox.operators.materialize import materialize
from farebox.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are toxic with a probability under one half; all of them if the labels tell nothing apart."""
    learnt = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    if not learnt.terms:
        return docs
    return docs.where(toxicity.toxicity(F.col("text"), share(spark, learnt))["score"] < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id. Texts without words are one class."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Null and empty texts contain none and stay."""
    whole = docs.select("text", F.struct("*").alias("doc"))  # so that no column clashes with the results'
    found = decontamination.find_leaks(whole, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark and ``n_chars`` to match. Null texts stay null."""
    found = credentials.find_credentials(docs.select("text", F.struct("*").alias("doc")))
    text = credentials.redacted(F.col("text"), F.col("credential_spans"))
    changed = found.select("doc.*", text.alias("_redacted"))
    n_chars = F.length("_redacted").cast(docs.schema["n_chars"].dataType)
    return changed.withColumns({"text": F.col("_redacted"), "n_chars": n_chars}).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    codec = byte_bpe.share_codec(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encoded_documents(docs.select("doc_id", "lang", "source", "text"), codec)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("secrets", without_secrets),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
