"""Centroid clustering, whitening and toxicity against plain versions of themselves.

All vectors and texts here, insults and threats included, are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import centroids, toxicity, whitening

VECTORS = "vec_id long, embedding array<double>, cluster string, `X` string"


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(8)
    values = draw.normal(size=(9, 6))[draw.integers(0, 9, 500)] * [3, 2, 1, 1, 0.5, 0.2] + draw.normal(scale=0.3, size=(500, 6))
    values[100:140] = values[100]
    return np.round(values, 2)


@pytest.fixture(scope="module")
def frame(spark, data):
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k, x.tolist(), "a", "b") for k, x in enumerate(data)] + [(900 + k, x, None, None) for k, x in enumerate(odd)]
    return spark.createDataFrame(rows, VECTORS).repartition(4)


def plain_clusters(vectors, ids, k, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centres = [list(vectors[i]) for i in first]

    def assign():
        out = []
        for x in vectors:
            far = [sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centres]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [x for x, (a, _) in zip(vectors, found, strict=True) if a == c]
            if own:
                centres[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centres


@pytest.mark.parametrize("clusters", [1, 12, 700])
def test_clusters_match_all_distances(frame, data, clusters):
    whole = [[int(v) for v in x] for x in np.floor(20 * data)]
    expected, centres = plain_clusters(whole, range(len(data)), clusters, 2, 7)
    found = centroids.cluster_vectors(frame, clusters=clusters, size=6, scale=20, rounds=2, seed=7)
    assert found.centroids.tolist() == centres
    got = {r.vec_id: r for r in centroids.with_inertia(found).collect()}
    assert {k: (r.cluster, r.distance) for k, r in got.items()} == dict(enumerate(expected))
    assert {r.inertia for r in got.values()} == {sum(d for _, d in expected)}
    for r in got.values():
        assert r.cluster_inertia == sum(d for c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_odd_tables(spark, frame):
    assert centroids.with_inertia(centroids.cluster_vectors(frame.limit(0))).count() == 0
    same = spark.createDataFrame([(5, [1.0] * 6)] * 3 + [(None, [2.0] * 6), (6, [1e30] * 6)], "vec_id long, embedding array<double>")
    got = centroids.cluster_vectors(same, clusters=2, size=6).assigned.collect()
    assert sorted((r.vec_id or 0, r.cluster) for r in got) == [(0, 0), (5, 1), (5, 1), (5, 1)]


def test_nearest_centroid_with_ties_and_large_values():
    draw = np.random.default_rng(2)
    vectors, centres = draw.integers(-3, 3, (3000, 4)), draw.integers(-3, 3, (50, 4))
    for scale in (1, 1 << 20):
        far = ((scale * vectors[:, None] - scale * centres[None]) ** 2).sum(2)
        cluster, distance = centroids.nearest(scale * vectors, scale * centres)
        assert (cluster == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_whitening_matches_the_covariance_matrix(frame, data):
    x = np.floor(64 * data).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    assert n < len(x) - 30
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    expected = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = whitening.whiten(frame.unionByName(frame)).orderBy("vec_id", "component").toPandas()
    assert len(got) == 2 * expected.size and set(got.n) == {n}
    got = got.drop_duplicates(["vec_id", "component"])
    found = got.whitened.to_numpy().reshape(expected.shape)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-8)
    assert got.explained.to_numpy()[:6] == pytest.approx(values[::-1] / values.sum())
    assert (got.deviation.to_numpy()[::6] == ((n * x - sums) ** 2).sum(1)).all()
    assert got.identity_error.max() < 1e-10


def test_whitening_of_close_and_missing_variances(spark, frame):
    draw = np.random.default_rng(3)
    flat = draw.normal(size=(4000, 24)) * np.r_[30, np.ones(22), 0]
    rows = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(flat)], "vec_id long, embedding array<double>")
    assert whitening.whiten(rows).agg(F.max("identity_error")).first()[0] < 1e-10
    assert whitening.whiten(rows, wanted=24).agg(F.max("component")).first()[0] == 23
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id between 100 and 139")).count() == 0
    assert whitening.whiten(frame.where("vec_id < 2")).count() == 2


def test_whitening_passes_need_few_tasks(spark, frame):
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    context = spark.sparkContext
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("whitening", "count the tasks of all passes")
        whitening.whiten(frame)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    stages = {k for job in tracker.getJobIdsForGroup("whitening") for k in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert len(tasks) > 10 and sum(tasks) < 100 * len(tasks) / 4


@pytest.mark.parametrize(("most", "stages"), [(128, 1), (9, 2)])
def test_whitening_passes_shuffle_only_many_sums(spark, monkeypatch, most, stages):
    monkeypatch.setattr(whitening, "MOST_SUMS", most)
    vectors = spark.range(40).select(F.array("id").alias("x")).repartition(10)
    blocks = whitening._Blocks(vectors, 1, 10 * whitening.PARTITION_BYTES // 8)
    context, group = spark.sparkContext, f"one pass, {most}"
    try:
        context.setJobGroup(group, "count the stages of a pass")
        assert blocks.total(lambda x: x.sum()) == 780
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)] == [stages]


def test_grammar_weighs_clauses():
    score = toxicity.scorer(toxicity.Model({"stupid": 0.9, "idiot": 0.9}))
    bare, aimed = score("What an idiot."), score("You are an idiot.")
    assert 0.5 < bare < aimed < score("Idiot, you!")
    assert score("Idiots everywhere") == bare
    assert score("That is not a stupid idea.") < 0.2 > score("He said they were idiots.")
    assert score("Not now. A stupid idea.") == pytest.approx(0.81)
    assert score("I will kill you") > 0.5 > score("I will kill time. You too.")
    assert score("kill") == score("unstupid") == score("") == score(None) == 0
    assert score("a stupid " * 30_000) == pytest.approx(1)


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(docs, labels.where(~held))
    found = toxicity.score_toxicity(docs, model).join(labels.where(held), "doc_id").withColumn("found", F.col("score") >= 0.5)
    shares = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.85 and shares[0] < 0.02


def test_insults_are_learnt_as_stems_but_not_from_copies(spark):
    draw = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("lon", "mir", "tas", "vek") for b in ("ab", "ed", "ol", "ur", "im")]
    text = [" ".join(draw.choice(words, 30)) for _ in range(600)]
    rows = [(k, t + (f" grob{draw.choice(words)}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k, t in enumerate(text)]
    rows += [(1000 + k, f"{text[0]} odd{k} kopie {text[1]}", 1) for k in range(200)] + [(None, "x", 1), (5000, None, 0), (5001, "", 1), (5002, "grobe", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    assert list(model.stems) == ["grob"]
    assert toxicity.learn(docs, docs.select("doc_id", "toxic").where("toxic = 1")).stems == {}
    assert toxicity.learn(docs.limit(0), docs.select("doc_id", "toxic")).stems == {}
    assert toxicity.score_toxicity(docs, model).count() == len(rows)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
