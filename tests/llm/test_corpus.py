"""Corpus operators against plain versions on small tables made up here, with
nulls, empty and long texts, copies, repeated rows and further columns."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import (bpe, contamination, curve, jaccard, language, line_runs, passages, quality,
                        token_files, vectors)

WORDS = [f"w{i}" for i in range(400)]
PHRASE = " ".join(f"p{i}" for i in range(30))


def _texts():
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 60)) for _ in range(12)]
    near = [b.replace(b.split()[30], "changed", 1) for b in base[:6]]
    odd = [None, "", "  \n ", "one", "ONE", "a b a b " * 40, "é " * 30 + PHRASE, PHRASE + " tail", "x" * 3000,
           "Same line\nown text\n\n", "same line \nother text"]
    return base + near + base[:4] + odd


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"c{i}", i) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "again", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, start int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates(docs, nothing):
    sets = []
    for text in TEXTS:
        w = [x.lower() for x in _words(text)]
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    part = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if p == high else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard.near_duplicates(docs, width=3, percent=80).collect()}
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}
    assert jaccard.near_duplicates(nothing).count() == 0


def test_near_duplicates_compares_blocks_of_large_clusters(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard.near_duplicates(docs, width=3, percent=80).collect()))
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 60)
    assert sorted(map(tuple, jaccard.near_duplicates(docs, width=3, percent=80).collect())) == whole


def test_a_shared_passage_alone_rarely_brings_texts_together():
    random = np.random.default_rng(1)
    passage = random.integers(0, 2**64, 50, np.uint64)
    sets = [np.unique(np.concatenate([passage, random.integers(0, 2**64, 450, np.uint64)])) for _ in range(40)]
    popular = np.zeros(1 << jaccard.POPULAR_BITS, np.int64)
    keys = [set(jaccard.sketch_keys(s, 80, popular).tolist()) for s in sets]
    met = [bool(keys[i] & keys[j]) for i in range(40) for j in range(i)]
    assert sum(met) < len(met) / 2
    near = np.unique(np.concatenate([sets[0][55:], random.integers(0, 2**64, 55, np.uint64)]))  # similarity 0.8
    assert keys[0] & set(jaccard.sketch_keys(near, 80, popular).tolist())


def test_repeated_passages(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words, gone = _words(text), set()
        for k in range(len(words) - 7):
            window = tuple(words[k:k + 8])
            if window in seen:
                gone.update(range(k, k + 8))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = passages.drop_repeated_passages(docs, size=8).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in rows)
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_common_lines(docs, nothing):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    uses = Counter(k for t in TEXTS for k in {key(x) for x in (t or "").split("\n")})
    got = {r.doc_id: r for r in line_runs.drop_common_lines(docs, least_docs=2).collect()}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or uses[key(x)] < 2]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (got[i].kept_text or "") == "\n".join(kept)
    one = {r.doc_id: r.kept_text for r in line_runs.drop_common_lines(docs, least_docs=2, keep_one=True).collect()}
    assert sorted(one[i] is not None for i in (0, 18)) == [False, True]
    assert line_runs.drop_common_lines(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    items = spark.createDataFrame([("long", PHRASE), ("short", "w1 w2"), ("none", None), ("gone", "zz yy")],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in contamination.contaminated_documents(docs, items).collect()}
    assert [i for i, r in got.items() if "long" in r.item_ids] == [i for i in got if PHRASE in (TEXTS[i] or "")]
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        short = sum(words[k:k + 2] == ["w1", "w2"] for k in range(len(words))) * 2
        assert got[i].n_words == len(words) and got[i].n_hit == 30 * (PHRASE in (text or "")) + short
    assert contamination.contaminated_documents(nothing, items).count() == 0
    terms = contamination.item_terms(items.where("item_id = 'long'"), "item_id", "text")
    near = contamination.proximity_matches(contamination.positional_index(docs, terms), terms, within=30)
    assert {r.doc_id for r in near.collect()} == {i for i, t in enumerate(TEXTS) if PHRASE in (t or "")}


def test_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 8))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.standard_normal(8) * 0.1], i % 2) for i in range(160)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, [float("nan")] * 8, 0),
             (204, [None] * 8, 0), (205, rows[0][1], None), (206, rows[0][1][:5], 0), (207, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    sound = {i: np.array(v, np.float32).astype(float) for i, v, g in rows if i <= 200}
    label = {i: g for i, _, g in rows}
    links = {i: [j for j in sound if j != i and label[i] == label[j] and
                 sound[i] @ sound[j] / np.linalg.norm(sound[i]) / np.linalg.norm(sound[j]) >= 0.98] for i in sound}
    for i, near in links.items():
        reached, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - reached
            reached |= new
            todo += new
        assert got[i] == (len(near), min(reached))
    assert all(got[i] == (0, i) for i in range(201, 208))
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_benchmark_without_texts_finds_nothing(docs):
    # an index for no terms holds no more than the lengths of the documents
    items = docs.where("false").select(F.lit("x").alias("item_id"), "text")
    rows = contamination.contaminated_documents(docs, items).collect()
    assert len(rows) == docs.count() and not any(r.n_hit or r.item_ids or r.contaminated for r in rows)
    terms = contamination.item_terms(items, "item_id", "text")
    assert contamination.positional_index(docs, terms).where("term is not null").count() == 0


def test_shard_files_cover_narrow_ranges(spark, tmp_path):
    import pyarrow.dataset as ds
    rows = spark.range(4000).select("id", (F.col("id") * 7919 % 997).alias("x"), (F.col("id") * 104729 % 991).alias("y"))
    placed = curve.curve_shards(rows, "id", ["x", "y"], 16)
    curve.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, back.select("id", "shard", "slot").collect())) == sorted(
        map(tuple, placed.select("id", "shard", "slot").collect()))
    files = list(ds.dataset(str(tmp_path / "shards"), partitioning="hive").get_fragments())
    wanted = (ds.field("x") < 100) & (ds.field("y") < 100)
    assert sum(bool(f.split_by_row_group(wanted)) for f in files) <= len(files) // 4


def test_hilbert_shards(spark, docs):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), (F.col("id") / 8).cast("long").alias("y"))
    walk = cells.withColumn("at", curve.hilbert_index([F.col("x"), F.col("y")], 3)).orderBy("at").collect()
    assert [r.at for r in walk] == list(range(64))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(walk, walk[1:]))
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"s{i % 5}", i * i) for i in range(101)],
                                 "id long, kind string, size long")
    placed = curve.curve_shards(rows, "id", ["kind", "size"], 4).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [25, 25, 25, 26] and all(s == list(range(len(s))) for s in slots)
    assert curve.curve_shards(rows.where("false"), "id", ["kind", "size"], 4).count() == 0


def test_byte_tokens(docs):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect():
        assert r.ids == own.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode()


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(name, "rb") as file:
        token_files.write_token_files(docs.where("component_id != 'again'"), str(tmp_path / "t"), file.read(), 2)
    own, start = Tokenizer.from_file(name), 0
    found = {r.doc_id: r for r in token_files.token_offsets(spark, str(tmp_path / "t")).collect()}
    tokens = {r.doc_id: r.tokens for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert tokens[i] == ids and (found[i].start, found[i].n_tokens) == (start, len(ids))
        start += len(ids)


def test_token_ids_where_letters_meet_marks(spark, tmp_path):
    # Made-up strings of letters, marks, digits, white space and accents.
    import tiktoken
    from tokenizers import Tokenizer
    rng, signs = np.random.default_rng(4), list("aAsStTrReEdDlLmM',,..  01-\n\té中ΣσK²—\u0301\x1c\x85")
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(5000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as file:
        words = file.read()
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    token_files.write_token_files(table, str(tmp_path / "t"), words, 2, plain_letters=True)
    own = Tokenizer.from_str(words.decode())
    for r in spark.read.parquet(str(tmp_path / "t")).collect():
        assert r.tokens == own.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.encode_texts(table, ranks).collect():
        assert r.ids == own.encode_ordinary(texts[r.doc_id])


def test_quality_votes(spark, nothing):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(WORDS, 30)) if i % 2 else "BUY!! NOW!! " * 12, i % 2) for i in range(200)]
    table = spark.createDataFrame(rows + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in quality.score_texts(table, table.where("doc_id < 100")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 200))
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    labelled = nothing.withColumn("quality", F.lit(1))
    assert {r.score for r in quality.score_texts(table, labelled).collect()} == {0.5}


def test_languages(spark):
    # Made-up sentences in two languages.
    english, french = "the house and the garden with the dog", "la maison et le jardin avec les chiens"
    known = spark.createDataFrame([(english, "en"), (french, "fr")] * 20, "text string, lang string")
    pages = spark.createDataFrame(
        [(1, "https://a.example.com/x", f'<html lang="en"><p>{english}</p></html>'),
         (2, "http://b.example.fr", f"<html><script>the and the</script><p>{french}</p></html>"),
         (3, None, None), (4, "", "<p>12 34</p>")], "page_id long, url string, html string")
    got = language.identify_languages(language.page_evidence(pages), language.fit_languages(known), "page_id",
                                      declared_col="declared", host_col="host").collect()
    assert {r.doc_id: r.language for r in got} == {1: "en", 2: "fr", 3: None, 4: None}


STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents with nulls, copies, a repeated row and clashing columns."""
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([("long", PHRASE), ("none", None)], "item_id string, text string").write.parquet(
        str(folder / "benchmark.parquet"))
    rows = [(i, t, "en", "a.example.com", len(t or ""), i, "x", i) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows + rows[3:4], "doc_id long, text string, lang string, source string, "
                                                    "n_chars long, cut long, ids string, component_id long")
    return table.repartition(2), str(folder)


def test_lines_stage(spark, corpus):
    docs, folder = corpus
    # Made-up copies of two lines in ten more documents.
    more = docs.where("doc_id = 0").drop("doc_id", "text").crossJoin(spark.range(100, 110).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("shared line\n own "), "id").alias("text"))).select(docs.columns)
    alone = more.withColumn("doc_id", F.col("doc_id") + 100).withColumn("text", F.lit("SHARED line"))
    kept = STAGES["lines"](spark, docs.union(more.union(alone).withColumn("n_chars", F.length("text"))), folder)
    assert kept.schema.names == docs.schema.names
    texts = [(r.doc_id, r.text, r.n_chars) for r in kept.collect()]
    assert sum("shared line" in (t or "").lower() for _, t, _ in texts) == 1
    assert {i for i, _, _ in texts} >= set(range(len(TEXTS))) | set(range(101, 110))
    assert all(n == len(t) for _, t, n in texts if t is not None)
    assert STAGES["lines"](spark, docs.where("false"), folder).count() == 0


def test_near_duplicates_stage(spark, corpus):
    docs, folder = corpus
    kept = STAGES["near duplicates"](spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    groups = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert set(ids) == {i for i, c in groups.items() if i == c} and ids.count(3) == 2
    assert {18, 19, 20, 21}.isdisjoint(ids) and {22, 23, 24} <= set(ids)


def test_benchmarks_stage(spark, corpus):
    docs, folder = corpus
    kept = STAGES["benchmarks"](spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if PHRASE not in (t or "")}


def test_tokens_stage(spark, corpus):
    docs, folder = corpus
    rows = STAGES["tokens"](spark, docs, folder).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.text == (TEXTS[r.doc_id] or "") and r.n_tokens == len(r.ids) for r in rows)


def test_encoding_replaces_a_column_of_ids(corpus):
    ranks = {bytes([i]): i for i in range(256)}
    table = bpe.encode_texts(corpus[0], ranks).withColumn("decoded", F.lit(1))
    assert {bytes(r.decoded) for r in bpe.decode_ids(table, ranks).collect()} == {(t or "").encode() for t in TEXTS}


def test_documents_without_language_labels_are_kept(spark):
    # Made-up texts; none names its language.
    table = spark.createDataFrame(
        [(1, "the house and the garden", None, "a.example.com"), (2, "la maison et le jardin", None, None),
         (3, "12 34", None, "a.example.com"), (4, None, None, None), (None, "no id", None, None)],
        "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.known_language(spark, table, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_passages_are_told_apart_by_whole_hashes(monkeypatch):
    # Hashes made up so that windows differ in their highest bits only.
    monkeypatch.setattr(passages, "rolling_hashes", lambda words, size: (
        np.arange(len(words) - size + 1, dtype=np.uint64) << np.uint64(48)) + np.uint64(7))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [" ".join(WORDS[:60])]})
    size, sent = passages.HASH_BYTES, []
    for runs in passages._window_runs(20)(iter([batch])):
        for hashes in runs.column("hashes").to_pylist():
            sent += [hashes[i:i + size] for i in range(0, len(hashes), size)]
    assert len(sent) == len(set(sent)) == 41
