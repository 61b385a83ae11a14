"""The text operators against plain definitions, on small made-up documents with odd rows among them."""

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import (
    byte_bpe,
    credentials,
    decontamination,
    fixity,
    jobs,
    licenses,
    line_rules,
    near_duplicates,
    repeated_spans,
    token_files,
    toxicity,
)
from farebox.llm.text import PieceCache, share

WORDS = "the of and tree house river stone light cloud paper garden é ñandú größe 中文".split()


def make_text(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ". ", "\n", "  ", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [make_text(rng, rng.randint(1, 120)) for _ in range(150)]
    near = [t.replace("river", "stone", 1) for t in texts[:20]]
    odd = [None, "", " ", "word", "long " * 20_000, "퟿\x00\x1c x"]
    return [*enumerate([*texts, *texts[:15], *near, *odd]), (3, "a repeated id"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return table.withColumns({"source": F.lit("host"), "fp": F.lit(1), "score": F.lit("x"), "spans": F.lit(None).cast("int"), "row": F.lit(0)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(rows):
    return sorted(rows, key=str)


def slow_simhash(text, k=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(tokens[i : i + k]) for i in range(len(tokens) - k + 1)] or [" ".join(tokens)] * bool(tokens)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_that_links_reach(docs, rows, empty):
    found = near_duplicates.near_duplicates(docs).collect()
    prints = [slow_simhash(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    want = [(doc_id, prints[i], smallest.get(root(i))) for i, (doc_id, _) in enumerate(rows)]
    assert by_id((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in found) == by_id(want)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.count() == len({root(i) for i in range(len(rows))}) and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    values = list({centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)})
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fp long")

    def classes(links):
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in links:
            parent[root(a)] = root(b)
        groups = collections.defaultdict(set)
        for v in values:
            groups[root(v)].add(v)
        return sorted(map(sorted, groups.values()))

    links = near_duplicates.link_fingerprints(table, 4, max_block_rows=50).collect()
    unsigned = [(r.src & (2**64 - 1), r.dst & (2**64 - 1)) for r in links]
    assert classes(unsigned) == classes((a, b) for a in values for b in values if (a ^ b).bit_count() <= 4)


@pytest.mark.parametrize("group_rows", [3, 40_000])
def test_repeated_bytes_equal_brute_force(spark, group_rows):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh éñ\n") for _ in range(1500))
    parts = [lambda: base[(a := rng.randint(0, 1200)) : a + rng.randint(150, 260)], lambda: rng.choice(["ab", "xyz", "q"]) * rng.randint(1, 150)]
    texts = ["".join(rng.choice(parts)() for _ in range(rng.randint(0, 4))) for _ in range(80)]
    rows = [*enumerate([*texts, None, "", "z" * 199, "y" * 200, "w" * 201]), (None, texts[3]), (5, "same id")]
    seen = collections.Counter()
    data = [(i, (t or "").encode()) for i, t in rows]
    for _, b in data:
        seen.update(b[s : s + 200] for s in range(len(b) - 199))
    want = []
    for i, b in data:
        gone = bytearray(len(b))
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone[s : s + 200] = b"\1" * 200
        kept = bytes(x for x, y in zip(b, gone) if not y)
        want.append((i, len(b), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_spans.repeated_spans(table, group_rows=group_rows).collect()
    assert by_id((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found) == by_id(want)
    assert repeated_spans.repeated_spans(table.where("false")).count() == 0


def test_line_counts_and_boilerplate(spark, docs, rows, empty):
    def slow(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    found = line_rules.line_rules(docs).collect()
    got = ((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert by_id(got) == by_id((i, *slow(t)) for i, t in rows)
    assert line_rules.line_rules(empty).count() == 0
    # Thirty pages with one menu line; one of them has little else.
    body = [" ".join(chr(97 + i % 26) * (1 + i // 26 + j) for j in range(60)) for i in range(30)]
    menu = " ".join(f"menu{j}" for j in range(100))
    pages = spark.createDataFrame([(i, f"{menu}\n{b if i else 'end'}", None) for i, b in enumerate(body)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in line_rules.line_rules(pages).collect()}
    assert all(r.removed_lines == [0] for r in found.values())
    assert [i for i, r in found.items() if not r.kept] == [0]


def test_boilerplate_of_a_large_host(spark):
    # 2,000 pages: 40 share a long footer and a short line, which is too rare to be more than chance.
    footer = "all prices include taxes and delivery within the country"
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(60)) + (f"\n{footer}\nread more" if i < 40 else "") for i in range(1999)]
    texts.append("\n".join(["a b c d e f g h i j", footer]))
    pages = spark.createDataFrame([(i, t, "large") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.removed_lines for r in line_rules.line_rules(pages).where("size(removed_lines) > 0").collect()}
    assert found == {i: [1] for i in [*range(40), 1999]}


def test_credentials(spark, docs, empty):
    # Made-up secrets for this test.
    rng = random.Random(3)
    parts = ["token", "=", ":", " ", '"', "PassWD", "secret", "api_key", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é", "😀", "\n"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(500))]
    patterns = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]

    def slow(text):
        found = [
            (m.start(), k, m.end(), kind)
            for k, (kind, pattern, group, size) in enumerate(patterns)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= size
        ]
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))

    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = credentials.find_credentials(table).select("text", credentials.written(F.col("base_spans")).alias("s"))
    assert all(r.s == slow(r.text) for r in found.collect())
    assert credentials.find_credentials(docs).count() == docs.count() and credentials.find_credentials(empty).count() == 0
    # A run of letters and digits counts only near a name or an address.
    loose = "Zm9vYmFyMTIzNDU2Nzg5MA"
    table = spark.createDataFrame([(f"user=bob {loose} end",), (f"only {loose} here",)], "text string")
    text = credentials.redacted(F.col("text"), F.col("credential_spans"))
    assert {r[0] for r in credentials.find_credentials(table).select(text).collect()} == {"[secret] [secret] end", f"only {loose} here"}


def test_words_and_numbers_are_encoded_once_whatever_is_beside_them():
    asked = []
    cache = PieceCache(lambda pieces: [asked.append(piece) or [len(piece)] for piece in pieces])
    found = cache.encode(["In 1999, a tree", "", "Of\nIn 1999."])
    assert sorted(asked) == sorted(["In", " 1999", ",", " a", " tree", "Of", "\n", "."])
    assert [ids.tolist() for ids in found] == [[2, 5, 1, 2, 5], [], [2, 1, 2, 5, 1]]


def test_pieces_of_odd_texts_get_the_ids_of_whole_texts():
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(8)
    parts = ["The", " a", "é", "×", "中", "。", "😀", "\u0301", "'s", "12", "!", ".", ",", " ", "  ", "\n", "\t", "\x85", "\xa0", "\u1680", "\u2003", "\u3000", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    encoder = token_files._Encoder(library)
    assert [ids.tolist() for ids in encoder.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_encoders_equal_their_libraries(spark, docs, rows, tmp_path, empty):
    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(4)
    parts = ["a", "th", "er", " ", "  ", "\n", "é", "中", "😀", "'s", "12", "!", "\x1c", "\xa0", "_", "\r\n", "​", "ing"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(3000)] + ["ab" * 3000, " " * 500, "the" * 900]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(path))
    ids = [i.tolist() for i in codec.encode(texts)]
    assert ids == library.encode_ordinary_batch(texts)
    assert all("".join(codec.decode_stream([i] for i in some)) == text for some, text in zip(ids, texts))
    shared = byte_bpe.share_codec(spark, path)
    column = byte_bpe.encoded(F.col("text"), shared)
    assert all(r.d == (r.text or "") for r in docs.select("text", byte_bpe.decoded(column, shared).alias("d")).collect())

    assert corpus_pipeline.encoded(spark, docs.withColumn("lang", F.lit("en")), "").where("restored").count() == docs.count()

    tokenizer = jobs.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(tokenizer)
    files = token_files.write_token_files(docs, token_files.share_tokenizer(spark, tokenizer), str(tmp_path))
    found = token_files.read_token_files(files).collect()
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    assert by_id((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == by_id(want)
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.start for r in ordered] == [sum(len(r.ids) // 4 for r in ordered[:i]) for i in range(len(ordered))]
    assert [r.doc_id for r in token_files.read_token_files(files, F.col("doc_id") == 7).collect()] == [7]
    assert token_files.read_token_files(token_files.write_token_files(empty, token_files.share_tokenizer(spark, tokenizer), str(tmp_path))).count() == 0


def test_leaks(spark, docs, empty):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.randint(12, 40)))) for i in range(60)] + [(60, None), (61, ""), (62, "w1")]
    filler = lambda n: " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))
    texts = [f"{filler(rng.randint(0, 200))} {items[i][1].upper()}, {filler(50)}" if i < 40 else filler(300) for i in range(60)]
    table = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").withColumn("leaks", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table, benchmark).select("doc_id", F.explode("leaks").alias("l")).collect()
    long_ones = {(r.doc_id, r.l.item) for r in found if r.l.item < 60}
    assert long_ones == {(i, i) for i in range(40)}
    assert {r.doc_id for r in found if r.l.item == 62} == {i for i, t in enumerate(texts) if re.search(r"\bw1\b", t.lower())}
    assert decontamination.find_leaks(docs, benchmark.where("false")).where("size(leaks) > 0").count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_nearest_examples_are_exact(spark):
    rng = random.Random(7)
    vectors = {tuple(sorted({(rng.randint(0, 30), rng.randint(1, 3)) for _ in range(rng.randint(1, 6))}, key=lambda p: p[0])) for _ in range(900)}
    vectors = [v for v in vectors if len({t for t, _ in v}) == len(v)]
    index = toxicity.NeighbourIndex([f"t{i}" for i in range(31)], [1 + i / 10 for i in range(31)], [(v, 1, rng.randint(0, 1), "x") for v in vectors], k=9)
    stored = {}
    for b, block in enumerate(index.blocks):
        for term, (at, weights) in block.items():
            for i, w in zip(at, weights):
                stored.setdefault(b * toxicity.BLOCK + int(i), {})[term] = w
    for query in vectors[:60]:
        weights = index._weights(query)
        all_of_them = sorted((sum(w * stored[i].get(t, 0) for t, w in weights) for i in stored), reverse=True)
        _, cosines = index.nearest(query)
        assert len(cosines) >= 9 and np.allclose(sorted(cosines, reverse=True), all_of_them[: len(cosines)])


def test_toxicity_on_held_out_documents(spark, data_root, docs, empty):
    rows = jobs.toxicity_scores(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    found = rows.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert found > 0.95
    index = share(spark, toxicity.fit_toxicity(docs, labels.where("false")))
    assert docs.select(toxicity.toxicity(F.col("text"), index)["score"].alias("s")).where("s = 0.5").count() == docs.count()
    assert empty.select(toxicity.toxicity(F.col("text"), index)).count() == 0


def test_copies_do_not_hide_telling_terms(spark):
    # Made-up words: many copies of one long clean text, and toxic texts that share only rarer words.
    rng = random.Random(8)
    filler = lambda: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(20))
    copied = " ".join(f"copied{i}" for i in range(400))
    texts = [(copied, 0)] * 700 + [(filler(), 0) for _ in range(900)] + [(f"{filler()} bad{i % 10}", 1) for i in range(200)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    index = toxicity.fit_toxicity(table, table)
    assert {f"bad{i}" for i in range(10)} <= set(index.terms)
    assert index.score("bad3")[0] > 0.5 > index.score(copied)[0]


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(-1, 1), (-2, 0)], [(1, 1), (2, 1)]])
def test_stage_keeps_all_documents_when_labels_tell_nothing(spark, docs, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_licenses(spark, docs, empty):
    texts = ["Copyright (c) 2001 A. Person\n\n" + licenses.MIT.replace("sublicense", "sub-license").upper(), "text\nreleased under the MIT LICENCE\nend", licenses.MIT + "but", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = licenses.known_licenses(spark)
    found = {(r.doc_id, r.line_no, r.license) for r in licenses.find_licenses(table, known).collect()}
    assert found == {(0, None, "MIT"), (1, None, None), (1, 1, "MIT"), (2, None, None), (3, None, None)}
    assert licenses.find_licenses(docs, known).count() == docs.count() and licenses.find_licenses(empty, known).count() == 0


def test_whole_licenses_in_any_layout(spark):
    fill = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text))
    texts = [(name, text) for name, text in licenses.license_texts()]
    rows = [(name, fill(text, width)) for name, text in texts for width in (70, 72, 75, 78, 80, 100)] + texts
    heads = {"MIT": "MIT License", "ISC": "ISC License", "BSD-3-Clause": "BSD 3-Clause License"}
    rows += [(name, f"{heads[name]}\n\nCopyright (c) 2020, A. Person\n\n{fill(text, 78)}") for name, text in texts if name in heads]
    holder = dict(texts)["BSD-3-Clause"].replace("the University", "the copyright holder").replace("REGENTS", "COPYRIGHT HOLDERS")
    rows += [("BSD-3-Clause", holder), (None, dict(texts)["Apache-2.0"].replace("(c) You must retain", "(c) You may drop"))]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licenses.find_licenses(table, licenses.known_licenses(spark)).where("line_no IS NULL").collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(rows)}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "BSD-2-Clause"} <= {name for name, _ in rows}


def test_licenses_below_long_notices(spark):
    texts, long = dict(licenses.license_texts()), "the very long name of a made-up foundation for the care of public software, " * 3
    rows = [
        ("MIT", f"Copyright (c) 2020 A. Person, B. Person\n    and C. Person\n\n{licenses.MIT}"),
        ("MIT", f"MIT License\n\nCopyright (c) 2020 {long}\n{licenses.MIT}"),
        ("BSD-3-Clause", re.sub("the University|REGENTS", long, texts["BSD-3-Clause"])),
        (None, "provided by neither the name of as is and in no event shall " * 50_000),
        (None, "x " * 1_000_000),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licenses.find_licenses(table, licenses.known_licenses(spark)).where("line_no IS NULL").collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(rows)}
    named = spark.createDataFrame([(1, "Copyright 2020 A. Person\nReleased under the MIT License.\n\nText")], "doc_id long, text string")
    assert [r.line_no for r in licenses.find_licenses(named, licenses.known_licenses(spark)).where("license = 'MIT'").collect()] == [1]


def test_replicas(spark):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 20).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(7, 300), F.lit("?")).when(F.col("page_id") != 499, F.col("html")))
    first, second = (fixity.warc_records(p, files=1) for p in (pages, damaged))
    assert fixity.compare_replicas(first, first).count() == 0
    found = fixity.compare_replicas(first, fixity.warc_records(pages.withColumn("html", F.when(F.col("page_id") == 7, F.lit("7" * 19 + "8")).otherwise(F.col("html"))), files=1)).collect()
    assert [(r.id, r.damage) for r in found] == [(7, "changed")]
    assert {7, 300, 499} <= {r.id for r in fixity.compare_replicas(first, second).collect()}
    assert [r.damage for r in fixity.compare_replicas(first, first.where("id < 499")).collect()] == ["missing"]
    assert fixity.compare_replicas(first.where("false"), first.where("false")).count() == 0


def test_lost_and_resized_records_leave_others_healthy(spark):
    # Made-up damage: one record cut short, one lost, one added, and one of two records with the same id changed.
    rows = [(i, "u", f"page {i} " * 9) for i in range(1000)] + [(500, "u", "twin"), (None, "u", "no id")]
    damaged = [(i, u, "page" if i == 3 else "twin!" if t == "twin" else t) for i, u, t in rows if i != 10] + [(2000, "u", "new")]
    first, second = (fixity.warc_records(spark.createDataFrame(r, "page_id long, url string, html string"), files=2) for r in (rows, damaged))
    found = fixity.compare_replicas(first, second).collect()
    assert sorted((r.id, r.damage) for r in found) == [(3, "changed"), (10, "missing"), (500, "changed"), (2000, "added")]
