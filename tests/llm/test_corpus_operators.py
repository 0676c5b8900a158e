"""Corpus operators against plain versions of themselves, over small odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    fingerprints,
    languages,
    likelihood,
    mixing,
    ngram_join,
    packing,
    quality,
    sharding,
    substrings,
    vectors,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, shard string, `Slot` string"


def sample_texts() -> list[str | None]:
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("lo", "ra", "Mé", "tu", "x") for b in ("na", "vi", "ß", "ko")]
    base = [[draw.choice(words) for _ in range(n)] for n in (3, 12, 13, 40, 90, 400)]
    texts = [" ".join(x) for x in base]
    texts += [" ".join(x[:7] + ["new"] + x[8:]) for x in base]
    texts += [" ".join(base[3] + x) for x in base] + [texts[4], texts[4].upper(), "  " + texts[4].replace(" ", "\n\t")]
    return [*texts, None, "", " \n ", "a", "a", "  ", "word " * 3000, "y" * 50_000]


@pytest.fixture(scope="module")
def rows():
    texts = sample_texts()
    random.Random(4).shuffle(texts)
    sources = ["a", "b", None, "a", "a"]
    return [(3 * k + 1, t, "en", sources[k % 5], None, "x", "y", "z") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_passages_match_a_plain_search(docs, rows, none):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for key in sorted(words):
        for k in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][k : k + 13]), key)
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, keep=["Slot"]).collect()}
    assert set(got) == set(words)
    removed = 0
    for key, own in words.items():
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < key:
                gone.update(range(k, k + 13))
        removed += len(gone)
        assert (got[key].n_words, got[key].n_removed, got[key].Slot) == (len(own), len(gone), "z")
        assert WORD.findall(got[key].text) == [w for k, w in enumerate(own) if k not in gone]
        if not gone:
            assert got[key].text == (next(r[1] for r in rows if r[0] == key) or "")
    assert removed > 100
    assert substrings.remove_repeated_passages(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, none):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    label = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {key: (len(sets[key]), label[key]) for key in sets}
    assert len(set(label.values())) < len(label) - 4
    assert ngram_join.near_duplicates(none).count() == 0


def test_large_group_is_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_SHINGLES", 5000)
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join(base[:k] + [f"own{k}"] + base[k + 1 :]) for k in range(5, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for t in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    label = smallest_reachable(range(len(sets)), links)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert got == label


def test_shards_are_even_and_mixed(docs, rows, none):
    got = sharding.interleave_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    shards = [sorted(r.slot for r in got if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    for source in ("a", "b", None):
        counts = [sum(r.shard == k and r.source == source for r in got) for k in range(4)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleave_shards(none, 4).count() == 0


def test_mix_meets_targets_within_the_cap(docs, rows, none):
    laid, mix = mixing.mix_sources(docs, (5, 2, 1), block_words=8)
    laid, mix = laid.collect(), mix.collect()
    size = {s: sum(r.size for r in laid if r.source == s) for s in ("a", "b", None)}
    assert size["a"] == sum(len(WORD.findall(r[1] or "")) for r in rows if r[3] == "a")
    target = {r.source: r.target for r in laid}
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    for source, key in (("a", "=a"), ("b", "=b"), (None, "")):
        assert sum(r.words for r in mix if r._source == key) == pytest.approx(target[source], abs=16)
    for row in laid:
        taken = sum(r.words for r in mix if row.size and r.start == row.start and r._source == row._source)
        assert taken <= 3 * row.size
    assert [x.count() for x in mixing.mix_sources(none, (5, 2, 1))] == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_blocks_are_permuted(spark, size):
    rows = spark.range(size).withColumn("size", F.lit(size)).withColumn("key", F.lit("a"))
    got = [r.to for r in rows.select("id", mixing.permuted("id", "size", F.lit(1), "key").alias("to")).orderBy("id").collect()]
    assert sorted(got) == list(range(size))
    steps = {(b - a) % size for a, b in zip(got, got[1:])}
    assert size < 1000 or len(steps) > size / 2  # neighbours don't keep a fixed distance


def test_every_shard_follows_the_targets(spark, tables):
    laid, mix = mixing.mix_sources(spark.read.parquet(f"{tables}/documents.parquet"), (5, 2, 1), block_words=16, shard_blocks=2000)
    target = {r._source: r.target for r in laid.select("_source", "target").distinct().collect()}
    counts = {(r.shard, r._source): r.n for r in mix.groupBy("shard", "_source").agg(F.countDistinct("ticket").alias("n")).collect()}
    shards = {shard for shard, _ in counts}
    assert len(shards) > 3
    for shard in shards:
        drawn = sum(n for (s, _), n in counts.items() if s == shard)
        for source, words in target.items():
            share = words / sum(target.values())
            assert abs(counts.get((shard, source), 0) - share * drawn) < 5 * (share * drawn) ** 0.5 + 3


def test_packed_pieces_give_back_every_document(docs, rows, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, folder, capacity=256).collect()
    for key, text, *_ in rows:
        pieces = sorted((r for r in got if r.doc_id == key), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for name in {r.sequence_id for r in got}:
        own = sorted((r.offset, r.length) for r in got if r.sequence_id == name)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert packing.pack_documents(none, folder).count() == 0


def test_encoder_agrees_on_unusual_text():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.encoder(packing.read_ranks(folder))
    for text in ("a <|endoftext|> b", "٣½ it's  \n\n x​\U0001f600", "\r\n\t  'LL don't", "\x00\x85　 é"):
        assert encode(text).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]


def test_differencing_balances_windows():
    lengths = np.random.default_rng(1).integers(1, 500, 300)
    window = packing.difference(lengths, 20)
    sums = np.bincount(window, lengths)
    assert len(sums) == 20 and sums.max() - sums.min() <= 20


def test_fingerprints_follow_edits(docs, rows, none):
    ordered = sorted(((k, t or "") for k, t, *_ in rows), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(docs).collect()}
    for (key, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        part = len(text) // 3
        edited = text[: len(text) - part] + following[:part]
        own = fingerprints.to_string(fingerprints.vector(text))
        assert (got[key].edited_text, got[key].fingerprint) == (edited, own)
        assert got[key].edited_fingerprint == fingerprints.to_string(fingerprints.vector(edited))
        assert got[key].near_next == fingerprints.likeness(own, fingerprints.to_string(fingerprints.vector(following)))
    a, b = "one paragraph of text\nand another one", "and another one\none paragraph of text"
    assert (fingerprints.vector(a) == fingerprints.vector(b)).all()
    assert len({r.fingerprint for r in got.values()}) == len({t for _, t in ordered})
    assert fingerprints.compare_neighbours(none).count() == 0


def test_ranges_of_fingerprints_meet(docs, monkeypatch):
    whole = {r.doc_id: r.near_next for r in fingerprints.compare_neighbours(docs).collect()}
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 5000)
    assert {r.doc_id: r.near_next for r in fingerprints.compare_neighbours(docs).collect()} == whole


def test_vectors_match_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 8))
    data = centres[draw.integers(0, 40, 400)] + draw.normal(scale=0.16, size=(400, 8))
    data[7], data[8], data[9] = data[6], 3 * data[6], 0
    rows = [(k, x.tolist(), int(k % 3) if k > 9 else 1) for k, x in enumerate(data)]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 8, 1), (903, data[6].tolist(), None), (904, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = data / np.maximum(np.linalg.norm(data, axis=1, keepdims=True), 1e-300)
    near = unit @ unit.T >= 0.93
    links = [(a, b) for a, b in combinations(range(400), 2) if near[a, b] and rows[a][2] == rows[b][2]]
    label = smallest_reachable([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in pair for pair in links) for r in rows}
    for cell, chunk in ((4000, 4000), (20, 30)):
        monkeypatch.setattr(vectors, "CELL_ROWS", cell)
        monkeypatch.setattr(vectors, "CHUNK_ROWS", chunk)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(frame).collect()}
        assert got == {k: (count[k], label[k], label[k] == k) for k in label}
    assert len(links) > 300
    assert vectors.near_vectors(frame.limit(0)).count() == 0


def test_compared_rows_grow_with_the_square_at_most(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK_ROWS", 100)
    counts = []
    for n in (1000, 2000):
        data = np.random.default_rng(6).normal(size=(n, 16))  # without clusters, so that nothing is out of reach
        frame = spark.createDataFrame([(k, "a", 1, x.tolist()) for k, x in enumerate(data)], "doc long, label string, copies long, vector array<double>")
        centres = vectors.fit_cells(data / np.linalg.norm(data, axis=1, keepdims=True), n // 40)
        cells = vectors.make_cells(frame, centres, n // 100 + 1, 0.93)
        counts.append(vectors._tiles(frame, cells).count())
    assert counts[0] < 2 * 1000**2 / 100 and counts[1] < 4.4 * counts[0]


def test_far_cells_are_out_of_reach(spark):
    data = np.repeat(np.eye(20), 30, axis=0) + np.random.default_rng(7).normal(scale=0.01, size=(600, 20))
    frame = spark.createDataFrame([(k, "a", 1, x.tolist()) for k, x in enumerate(data)], "doc long, label string, copies long, vector array<double>")
    cells = vectors.make_cells(frame, np.eye(20), 20, 0.93)
    assert vectors._tiles(frame, cells).count() == 600


def test_quality_on_held_out_documents(spark, tables, docs, none):
    given = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.learn(given, labels.where(~held), "quality")
    right = quality.score_quality(given, model).join(labels.where(held), "doc_id")
    assert right.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.95
    scores = quality.score_quality(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(none, model).count() == 0


def test_quality_tells_words_of_one_shape_apart(spark):
    draw = random.Random(4)
    words = {1: "river stone apple cloud tiger".split(), 0: "xqzvk wjqpf bbgtr zzkqj vvxwq".split()}
    rows = [(k, " ".join(draw.choices(words[k % 2], k=30)), k % 2) for k in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn(frame, frame.where("doc_id < 80").select("doc_id", "quality"), "quality")
    for row in quality.score_quality(frame.where("doc_id >= 80"), model).collect():
        assert (row.score > 0.5) == (row.doc_id % 2 == 1)


def test_likelihood_learns_the_order_of_words(spark, docs, none):
    draw = random.Random(1)
    text = [" ".join("one two three four".split() * draw.randint(20, 40)) for _ in range(200)]
    corpus = spark.createDataFrame([(k, t) for k, t in enumerate(text)], "doc_id long, text string").repartition(2)
    model = likelihood.train(corpus)
    pair = spark.createDataFrame([(1, text[0]), (2, " ".join(sorted(text[0].split())))], "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in likelihood.score(pair, model).collect()}
    assert got[1] > got[2] + 1
    assert {r.n_words for r in likelihood.score(docs, model).collect() if r.per_word is None} == {0}
    assert likelihood.score(none, likelihood.train(none)).count() == 0


def test_likelihood_learns_from_words_at_every_position(spark):
    text = " ".join(f"w{k}" for k in range(16))
    corpus = spark.createDataFrame([(k, text) for k in range(4000)], "doc_id long, text string").repartition(2)
    assert likelihood.score(corpus.limit(1), likelihood.train(corpus)).first().per_word > -0.5


@pytest.mark.parametrize("scale", [0.1, 40])  # scores that are small, and too large to be raised to a power of e
def test_likelihood_of_classes_matches_a_plain_softmax(scale):
    draw = np.random.default_rng(4)
    parameters = draw.normal(0, scale, len(likelihood.start_parameters())).astype(np.float32)
    entry = draw.integers(0, likelihood.CLASSES, 300)
    sides = draw.integers(0, likelihood.CLASSES + 1, (300, 4)) + np.arange(4) * (likelihood.CLASSES + 1)
    table, bias, weights = (x.astype(float) for x in likelihood.layers(parameters))
    scores = np.c_[np.tanh(table[sides].sum(1) + bias), np.ones(300)] @ weights
    expected = scores[np.arange(300), entry] - np.logaddexp.reduce(scores, axis=1)
    assert np.allclose(likelihood.log_chances(likelihood.layers(parameters), entry, sides), expected, rtol=1e-3, atol=1e-3)


def test_likelihood_holds_the_scores_of_few_words_at_once():
    sides = np.random.default_rng(5).integers(0, likelihood.CLASSES + 1, (20_000, 4))
    model = likelihood.layers(likelihood.start_parameters())
    tracemalloc.start()
    try:
        likelihood.log_chances(model, np.zeros(len(sides), int), sides)
        assert tracemalloc.get_traced_memory()[1] < len(sides) * likelihood.CLASSES
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("scale", [0.1, 10])  # scores that are small, and too large to be raised to a power of e
def test_likelihood_learns_by_the_plain_gradient(scale):
    draw, n = np.random.default_rng(6), 700
    parameters = draw.normal(0, scale, len(likelihood.start_parameters())).astype(np.float32)
    entry = draw.integers(0, likelihood.CLASSES, n)
    sides = draw.integers(0, likelihood.CLASSES + 1, (n, 4)) + np.arange(4) * (likelihood.CLASSES + 1)
    table, bias, weights = (x.astype(float) for x in likelihood.layers(parameters))
    hidden = np.c_[np.tanh(table[sides].sum(1) + bias), np.ones(n)]
    scores = hidden @ weights
    error = (np.exp(scores - np.logaddexp.reduce(scores, axis=1)[:, None]) - np.eye(likelihood.CLASSES)[entry]) / n
    back = error @ weights[:-1].T * (1 - hidden[:, :-1] ** 2)
    slope = np.zeros_like(table)
    np.add.at(slope, sides, back[:, None])
    expected = [v - g / np.sqrt(1 + g**2) for v, g in ((table, slope), (bias, back.sum(0)), (weights, hidden.T @ error))]
    model = likelihood.layers(parameters)
    likelihood.learn_batch(model, [np.ones_like(x) for x in model], entry, sides, 1)
    assert all(np.allclose(got, want, rtol=1e-4, atol=1e-4) for got, want in zip(model, expected, strict=True))
    assert np.abs(slope).max() > 0.001


def test_likelihood_counts_each_occurrence_of_a_rare_word(spark):
    texts = ["deep deep deep river", "river deep", "", "new river new", "deep"]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = []
    for common in (likelihood.COMMON, 1):  # all words common, or all rare
        model = likelihood.train(corpus, common=common)
        got.append([r.log_likelihood for r in likelihood.score(corpus, model).orderBy("doc_id").collect()])
    assert model.rare.count() == 3
    assert np.allclose(*got, atol=1e-3)


def test_likelihood_shares_out_one_chance_among_all_words(spark):
    times = {f"v{k}": 1 + k % 40 for k in range(3000)}
    corpus = spark.createDataFrame([(k, w) for k, (w, n) in enumerate(times.items()) for _ in range(n)], "doc_id long, text string")
    words = spark.createDataFrame(list(enumerate(times)), "doc_id long, text string")
    got = []
    for common in (likelihood.COMMON, 2000):  # all words common, or nearly all rare
        model = likelihood.train(corpus, common=common)
        got.append({r.doc_id: r.log_likelihood for r in likelihood.score(words, model).collect()})
        assert len(got[-1]) == len(times)
        assert 0.95 < sum(np.exp(list(got[-1].values()))) <= 1.001
    assert model.rare.count() > 1000
    assert all(abs(got[0][k] - got[1][k]) < 0.01 for k in got[0])


def test_languages_use_all_evidence(spark, tables, none):
    names, shares = languages.learn_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    found = languages.identify_languages(pages, names, shares)
    assert found.where("language = declared").count() > 0.97 * pages.count()
    odd = [(1, None, None), (2, "http://h.example/de/", '<html lang="de"><p></p>'), (2, "", ""), (3, "no address", "<script>x")]
    got = languages.identify_languages(spark.createDataFrame(odd, "page_id long, url string, html string"), names, shares).collect()
    assert sorted(r.page_id for r in got) == [1, 2, 2, 3]
    assert "de" in [r.language for r in got if r.page_id == 2]
    assert languages.identify_languages(pages.limit(0), names, shares).count() == 0


def test_hashes_of_ranges_do_not_depend_on_chunks(monkeypatch):
    from ledgerlens.llm import words

    data = np.frombuffer(" ".join(x or "" for x in sample_texts()).encode(), np.uint8)
    space = words.IS_SPACE[np.r_[np.uint8(32), data, np.uint8(32)]]
    edges = np.flatnonzero(space[1:] != space[:-1])
    whole = words.hash_ranges(data, edges[::2], edges[1::2])
    monkeypatch.setattr(words, "CHUNK_BYTES", 64)
    assert (words.hash_ranges(data, edges[::2], edges[1::2]) == whole).all()
    assert len(set(whole.tolist())) == len({zlib.crc32(data[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True)})
