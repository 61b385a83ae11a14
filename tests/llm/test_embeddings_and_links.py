"""Whitening, conversation repair and the n-gram join against plain definitions, on small made-up rows."""

import itertools
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import byte_bpe, jobs
from farebox.llm.conversation_repair import parsed, repair_report, repaired_turns
from farebox.llm.ngram_join import ngram_hashes, similar_classes
from farebox.llm.whitening import components, whiten

NAN, INF = float("nan"), float("inf")


# Whitening -------------------------------------------------------------------

def test_components_equal_those_of_a_general_solver():
    rng = np.random.default_rng(1)
    for rank in (1, 3, 8):
        rows = rng.normal(size=(50, rank)) @ rng.normal(size=(rank, 8)) * 10 ** rng.uniform(-3, 3, size=8)
        covariance = np.cov(rows.T, bias=True)
        values, vectors = components(covariance)
        assert len(values) == rank and np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:rank], rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
        assert np.allclose(vectors * values @ vectors.T, covariance, atol=1e-12 * values[0])


def test_whitened_vectors_vary_alike_and_odd_ones_are_left_out(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 6)) * [9, 5, 3, 2, 1, 1]).tolist()
    odd = [None, [NAN] + [0.0] * 5, [INF] + [0.0] * 5, [None] + [1.0] * 5, [1.0], []]
    rows = [*enumerate(vectors), *enumerate(vectors[:20]), *[(7, v) for v in odd], (None, vectors[0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit(1))).toPandas()
    x = np.floor(np.array(vectors) * 256)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * 81 and set(found.n) == {60} and found.identity_error.max() < 1e-9
    one = found[found.vec_id == 30].sort_values("component")
    assert np.allclose(abs(one.whitened), abs((x[30] - x.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])))
    assert np.allclose(one.explained, values[:1:-1] / values.sum())
    assert set(one.deviation) == {int(((60 * x[30] - x.sum(axis=0)) ** 2).sum())}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_vectors_that_span_nothing_have_no_components(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whiten(rows).count() == 0


def test_distances_beyond_a_long_are_null(spark):
    rows = spark.createDataFrame([(0, [1e12, 0.0]), (1, [-1e12, 1.0]), (2, [1e12, 2.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten(rows).collect()} == {None}


# Conversations -----------------------------------------------------------------

def cheapest(rows):
    """Tries all edits with up to two turns inserted at each place."""
    best = None
    for edits in itertools.product(*["D" if gone else "DKR" for _, gone, _ in rows]):
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            cost, audit, options = 3 * sum(inserted), "", [""]
            for i in range(len(rows) + 1):
                audit += "I" * inserted[i]
                options = [o + r for o in options for r in map("".join, itertools.product("ua", repeat=inserted[i]))]
                if i < len(rows):
                    initial, _, cut = rows[i]
                    audit += edits[i]
                    cost += {"D": 4, "K": 0, "R": 3}[edits[i]] + 3 * (cut and edits[i] != "D")
                    options = [o + r for o in options for r in {"D": [""], "K": [initial], "R": ["u", "a"]}[edits[i]]]
            sound = lambda r: r == "" or (r := r.removeprefix("s")) and r == "ua" * (len(r) // 2)
            if any(map(sound, options)) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_the_parse_finds_the_cheapest_and_least_audit():
    rng = random.Random(3)
    ending = {0: 0, 1: 2, 2: 1, 3: 0}
    for _ in range(60):
        rows = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(1, 4))]
        symbols = "".join("-" if gone else initial.upper() if cut else initial for initial, gone, cut in rows)
        ways = {end: cell for (start, end), cell in parsed(symbols).items() if start == 0}
        found = min((cost + 3 * ending[s], audit + "I" * ending[s]) for s, (cost, audit) in ways.items())
        assert found == cheapest(rows), symbols


# Made-up turns: a sound one, one with all faults, one with odd values, and one of which nothing is left.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \t"), (2, 5, "user", "One."), (2, 5, "user", "One."),
    (3, None, None, None), (3, 7, "assistant", "Yes."),
    (4, 1, "tool", ""), (None, 1, "user", "No id."),
]


def test_repair_report_counts_faults_and_digests_what_is_left(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("x")).repartition(3)
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}
    digest = lambda *said: sha256("\n".join(said).encode()).hexdigest()
    assert report[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hello!"))
    assert report[2] == (2, 1, 2, 1, 2, 18, "KRDDD", digest("user:One.", "assistant:Two"))
    assert report[3] == (0, 1, 0, 0, 1, 7, "DIK", digest("user:", "assistant:Yes."))
    assert report[4] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert report[None][5:7] == (3, "KI")
    said = repaired_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("t"))
    for row in said.collect():
        assert digest(*[f"{t.role}:{t.text}" for t in row.t]) == report[row.conv_id][-1]


def test_a_long_conversation_read_in_parts_is_repaired_as_a_whole(spark):
    rng = random.Random(4)
    turns = [(1, i, rng.choice(["user", "assistant"]), rng.choice(["a.", "b", f"{i}."])) for i in range(700)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (whole,) = repair_report(table).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        (parts,) = repair_report(table).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert parts == whole and whole.duplicate > 0


def test_no_turns_make_no_report(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


# N-gram join -------------------------------------------------------------------

def ngrams(text, n=5):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 4000)}"
    base = [[word() for _ in range(rng.randint(30, 90))] for _ in range(25)]
    texts = []
    for words in base:
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 12])):  # chains of copies, each a little further off
            words = list(words)
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += texts[:10] + [None, "", " \n", "few words", "FEW\tWORDS", "few", "x " * 3000, "x " * 3001]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    found = {r[0]: (r[1], r[2]) for r in similar_classes(spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit(1)).repartition(4)).collect()}
    sets = {i: ngrams(text) for i, text in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
            least, other = sorted((label[a], label[b]))
            label = {i: least if c == other else c for i, c in label.items()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}


def test_no_documents_have_no_classes(spark):
    assert similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ngram_hashes_tell_short_texts_and_orders_apart():
    assert len(ngram_hashes("a b c d e a b c d e", 5)) == 5
    different = ["a", "a a", "a b", "b a", "a b c d e", "e d c b a", "a b c d"]
    assert len({int(h) for text in different for h in ngram_hashes(text, 5)}) == len(different)


# The pipeline's last stage -------------------------------------------------------

def test_encoded_documents_keep_other_columns_and_restore_the_text(spark):
    codec = byte_bpe.share_codec(spark, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    texts = [None, "", "one two", "é" * 5000, "\x00 <|endoftext|>"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    found = {r.doc_id: r for r in byte_bpe.encoded_documents(docs, codec, part_bytes=100).collect()}
    assert len(found) == len(texts) and all(r.restored and r.n_tokens == len(r.ids) for r in found.values())
    assert byte_bpe.encoded_documents(docs.where("false"), codec).count() == 0


def test_stages_keep_columns_that_share_names_with_results(spark, data_root):
    docs = spark.createDataFrame(
        [(1, "password = hunter2hunter2", 5, "own"), (2, None, None, None)], "doc_id long, text string, n_chars long, leaks string"
    ).withColumns({"base_spans": F.lit(1), "credential_spans": F.lit(2)})  # the password is made up for the test
    folder = f"{data_root}/sf0.001"
    for stage in (corpus_pipeline.without_leaks, corpus_pipeline.without_secrets):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() == 2
    first = kept.orderBy("doc_id").first()
    assert "hunter2" not in first.text and first.n_chars == len(first.text) and first.leaks == "own"
