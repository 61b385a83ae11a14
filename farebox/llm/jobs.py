"""The text operators applied to a folder of tables, each over all rows.

``documents`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id,
toxic``; ``benchmark`` has ``item_id, text``. Tokenizer files are read from the
folder in the environment variable ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    byte_bpe,
    credentials,
    decontamination,
    fixity,
    licenses,
    line_rules,
    near_duplicates,
    ngram_join,
    repeated_spans,
    token_files,
    toxicity,
    whitening,
)
from farebox.llm.text import share
from farebox.sources.locations import new_shared_folder
from farebox.sources.tables import read_table

FOLDS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from training: one in ``FOLDS``, by its id. A null id has no labels and is not held out."""
    return F.coalesce(F.crc32(id_col.cast("string")) % FOLDS == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt without the held-out documents, and the evidence."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    index = share(spark, toxicity.fit_toxicity(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its class of near-duplicates."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for each document, the boilerplate lines to remove from it, and whether it is kept."""
    return line_rules.line_rules(read_table(spark, data_dir, "documents"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document has, and where they are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = credentials.find_credentials(docs)
    base = F.col("base_spans")
    return found.select(
        "doc_id",
        credentials.count_kind(base, "assign").alias("n_assign"),
        credentials.count_kind(base, "access").alias("n_access"),
        credentials.count_kind(base, "hex").alias("n_hex"),
        F.sha2(credentials.written(base), 256).alias("base_sha256"),
        credentials.written(F.col("credential_spans")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to files and read them back: where each starts, how many ids, and their CRC-32.

    Files stay in ``out_dir``; without it they go to a shared folder that lasts as long as the session.
    """
    tokenizer = token_files.share_tokenizer(spark, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    folder = out_dir or posixpath.join(new_shared_folder(spark), "tokens")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer, folder)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in documents: one row for each document and item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item").alias("item_id"), "leak.score", "leak.shingles")


def bpe_digests(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    codec = byte_bpe.share_codec(spark, ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), codec).alias("d")).select("doc_id", "d.*")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 200-byte strings that occur more than once."""
    found = repeated_spans.repeated_spans(read_table(spark, data_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The digest of each document's canonical text, with its licence, and the lines that name a licence."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def compare_page_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Damaged records in the second of two copies of a table of pages, both written as web archives."""
    files = max(1, -(-first.count() // fixity.FILE_RECORDS))
    return fixity.compare_replicas(fixity.warc_records(first, files=files), fixity.warc_records(second, files=files))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's whitened coordinates along the four main components, its distance from the mean, and the fit's accuracy."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), count=4, steps=256)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their sequences of five words."""
    return ngram_join.similar_classes(read_table(spark, data_dir, "documents"), words=5, percent=80)
