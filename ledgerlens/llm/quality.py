"""Score text quality by the labels of similar documents.

A text is described by its words, by the shapes it is written in, which are
triples of character classes (letter case, digits, kinds of punctuation, white
space), and by repeated words. A bounded sample of labelled documents is decomposed into latent
dimensions. Every document is then compared with all vectors of the sample, and
the nearest vote with their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import random_place
from ledgerlens.llm.words import split_words

CLASSES = [b" \t\v\f\r", b"\n", b"0123456789", b".,", b"!?", b"#$%&*@^~", b"|<>=+_/\\", b"'\"`", b"()[]{};:-"]
N_CLASSES = len(CLASSES) + 4
CLASS_OF = np.full(256, len(CLASSES), np.int32)  # control characters
CLASS_OF[ord("a") : ord("z") + 1] = len(CLASSES) + 1
CLASS_OF[ord("A") : ord("Z") + 1] = len(CLASSES) + 2
CLASS_OF[128:] = len(CLASSES) + 3
for number, characters in enumerate(CLASSES):
    CLASS_OF[list(characters)] = number
TRIPLES = N_CLASSES**3
WORDS = TRIPLES + 3  # the first of the terms that words are hashed to
TERMS = WORDS + 2048
ROWS = 64
CHUNK_BYTES = 1 << 20


class Model(NamedTuple):
    """Term weights, the latent basis, and the sample's unit vectors and labels."""

    weight: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.ChunkedArray) -> np.ndarray:
    """How often each term occurs in each text; a null has none."""
    words, n = split_words(texts), len(texts)
    counts = np.zeros(n * TERMS)
    for lo in range(0, len(words.data) - 2, CHUNK_BYTES):
        kind = CLASS_OF[words.data[lo : lo + CHUNK_BYTES + 2]]
        triple = (kind[:-2] * N_CLASSES + kind[1:-1]) * N_CLASSES + kind[2:]
        row = np.searchsorted(words.row_starts, np.arange(lo, lo + len(triple)), "right") - 1
        counts += np.bincount(np.clip(row, 0, n - 1) * TERMS + triple, minlength=n * TERMS)
    term = (words.hashes % np.uint64(TERMS - WORDS)).astype(np.int64)
    counts += np.bincount(words.row * TERMS + WORDS + term, minlength=n * TERMS)
    counts = counts.reshape(n, TERMS)
    counts[np.diff(words.row_starts) == 1] = 0
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.row[1:] == words.row[:-1])
    counts[:, TRIPLES] = np.bincount(words.row[1:][again], minlength=n)
    counts[:, TRIPLES + 1] = np.bincount(words.row[1:][~again], minlength=n)
    share = counts[:, TRIPLES] / np.maximum(counts[:, TRIPLES : TRIPLES + 2].sum(1), 1)
    counts[:, TRIPLES + 2] = 10_000 * share**2  # next to nothing unless repeats are a habit of the text
    return np.log1p(counts).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def latent_basis(x: np.ndarray, dimensions: int, passes: int = 8) -> np.ndarray:
    """The leading right singular vectors of ``x``, by repeated products with a few random vectors.

    A full decomposition would take several times the memory of ``x``.
    """
    size = min(dimensions + 16, *x.shape)
    q = np.random.default_rng(5).normal(size=(x.shape[1], size)).astype(np.float32)
    for _ in range(passes):
        q = np.linalg.qr(x.T @ (x @ np.linalg.qr(q)[0]))[0]
    return q @ np.linalg.svd(x @ q, full_matrices=False)[2][:dimensions].T


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> Model:
    """Latent dimensions of the sample's weighted term counts, which are scaled in place."""
    weight = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + np.float32(0.1)
    terms *= weight
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-12)
    basis = latent_basis(terms, dimensions)
    return Model(weight, basis, unit(terms @ basis), labels.astype(np.float32))


def vote(model: Model, terms: np.ndarray, neighbours: int = 15) -> np.ndarray:
    """For each row the share of label 1 among its neighbours, weighted by similarity."""
    if not len(model.labels):
        return np.ones(len(terms))
    near = unit(terms * model.weight @ model.basis) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64)
    total = weight.sum(1)
    voted = (weight * model.labels[top]).sum(1) / np.maximum(total, 1e-12)
    return np.clip(np.where(total > 0, voted, model.labels.mean()), 0, 1)


def learn(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", per_label: int = 1500) -> Model:
    """Fit on about ``per_label`` documents of each label, drawn by a hash of the key.

    Null labels and labelled keys without a document are left out. The sample is
    bounded by ``per_label``, so it is broadcast and its term counts are collected.
    Without any labelled document there is nothing to hold against a text, and the
    model scores all of them 1.
    """
    labels = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    sizes = {row[0]: row[1] for row in labels.groupBy("_label").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_label / n)]) if sizes else F.lit(None)
    sample = labels.where(random_place(3, "_key") < (share[F.col("_label")] if sizes else F.lit(0.0)))
    found = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text")).join(F.broadcast(sample), "_key")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = pa.Table.from_batches([batch.slice(at, ROWS)])
                rows = [x.tobytes() for x in term_counts(part["_text"])]
                yield pa.RecordBatch.from_arrays([part["_label"].combine_chunks(), pa.array(rows, pa.binary())], ["label", "terms"])

    rows = found.selectExpr("cast(_label as double) _label", "_text").mapInArrow(terms, "label double, terms binary").collect()
    if not rows:
        nothing = np.zeros((0, 0), np.float32)
        return Model(nothing, nothing, nothing, np.zeros(0, np.float32))
    rows.sort(key=lambda row: (row[0], bytes(row[1])))
    found_labels = np.array([row[0] for row in rows])
    counts = np.empty((len(rows), TERMS), np.float32)
    while rows:  # each row's bytes go as soon as they are copied
        counts[len(rows) - 1] = np.frombuffer(rows.pop()[1], np.float32)
    return fit(counts, found_labels)


def quality_score(model: Model, text: str = "text") -> Column:
    """A column with the score of each text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [vote(model, term_counts(pa.chunked_array([texts.slice(at, ROWS)]))) for at in range(0, len(texts), ROWS)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score(F.col(text).cast("binary"))


def score_quality(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: from 0 to 1, higher where label 1 is likelier.

    Null and empty texts resemble nothing and get the sample's share of label 1.
    Equal texts have equal scores. An empty table gives an empty table. Further
    columns are ignored.
    """
    return docs.select(F.col(key).alias("doc_id"), quality_score(model, text).alias("score"))
