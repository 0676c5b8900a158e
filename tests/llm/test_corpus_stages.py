"""The stages from documents to packed sequences, on odd rows, and every corpus query on empty tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries, stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def words(seed, n=80):
    draw = random.Random(seed)
    return "\n".join(" ".join(f"w{draw.randint(0, 5000)}" for _ in range(10)) for _ in range(n // 10))


A, B, C = words(1), words(2), words(3)
ROWS = [
    (1, A), (5, A), (5, B), (5, B), (None, C), (None, C + " more"), (None, words(4)), (7, A + " x"), (8, None), (9, None), (10, ""), (None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "a" if t != C else None, len(t or "")) for k, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def kept(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_near_copies_go_row_by_row(spark, docs):
    got = stages.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    texts = kept(got)
    with_words = {t for t in texts if t[1]}
    assert {(1, A), (5, B), (0, words(4))} < with_words
    assert len(with_words & {(0, C), (0, C + " more")}) == 1 and len(texts) == 4 + 4
    assert [k for k, t in texts if not t] == [0, 8, 9, 10]


def test_without_labels_every_document_stays(spark, docs, nothing):
    assert kept(stages.drop_low_quality(spark, docs, nothing)) == kept(docs)


def test_passages_are_cut_once(spark, docs):
    got = kept(stages.cut_repeated_passages(spark, docs, ""))
    assert len(got) == len(ROWS) and got.count((5, B)) == 2
    assert [(k, t.strip()) for k, t in got if k in (1, 7)] == [(1, A), (7, "x")] and (5, "") in got


def test_mixture_keeps_line_breaks(spark, docs):
    uses = stages.mix_sources(spark, docs, "").collect()
    given = {t for _, t in ROWS if t}
    parts = [u.text for u in uses if u.text not in given]
    assert parts and all(u.text.strip() and u.n_chars == len(u.text) for u in uses)
    assert all(any(part.rstrip() in t for t in given) or "\n" in part for part in parts)
    assert any("\n" in part.strip() for part in parts)


def test_all_rows_are_packed(spark, docs):
    got = stages.pack_sequences(spark, docs, "")
    assert got.where("start = 0").count() == len(ROWS)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores, queries.pseudo_likelihoods, queries.text_fingerprints, queries.training_shards,
        queries.repeated_passages, queries.source_mixture, queries.near_duplicate_vectors, queries.packed_sequences,
        queries.page_languages, queries.near_duplicate_groups, queries.vector_clusters, queries.toxicity_scores, queries.whitened_vectors,
    ],
    ids=lambda q: q.__name__,
)
def test_empty_tables_give_empty_tables(spark, nothing, query):
    assert query(spark, nothing).count() == 0


def test_stages_of_empty_tables(spark, nothing):
    docs = spark.read.parquet(f"{nothing}/documents.parquet")
    for stage in (stages.drop_low_quality, stages.drop_near_duplicates, stages.cut_repeated_passages, stages.mix_sources, stages.pack_sequences):
        assert stage(spark, docs, nothing).agg(F.count("*")).first()[0] == 0
