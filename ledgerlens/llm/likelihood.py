"""Score documents by how well each word is predicted from its neighbours.

A small network sees two words on either side of a masked one and gives a
probability to every class of words, by hash. Within its class, a word is as
likely as it is frequent in the corpus, so the vocabulary holds every word of the
corpus. The sum of the logarithms over all words of a document is its
pseudo-likelihood.

The counts of common words go to every task. Those of rare words, whose number
grows with the corpus, are joined to lists of the documents where the words occur.

Training is spread over the corpus: in each round every task starts from the
same parameters and learns from its own documents. The results are averaged,
weighted by the words they have seen. The rounds share out the words, so that
each word of the corpus is predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, split_words

CLASSES = 256
COMMON = 100_000  # a word is common if it is one of so many words of the corpus, or more
COUNTED = 1 << 21
HIDDEN = 32
SHIFTS = (-2, -1, 1, 2)
BATCH = 2048
BLOCK = 512  # the scores of so many words fit into a core's own cache
ROWS = 64
SENT = 1 << 16  # words that one batch takes back to Spark
GROUPS = 1024
SIZES = [(len(SHIFTS) * (CLASSES + 1), HIDDEN), (HIDDEN,), (HIDDEN + 1, CLASSES)]
LARGEST = 70  # powers of e up to here can be weighted and added up as they are
TRAINED = "part long, words double, parameters binary"
SCORED = "word long, places array<long>, doc_id long, n_words long, log_likelihood double"
SCORED_NAMES = [column.split()[0] for column in SCORED.split(", ")]


class Model(NamedTuple):
    """The network, the words in each class, and the logarithms of the words' counts."""

    parameters: np.ndarray
    totals: np.ndarray
    common: np.ndarray
    common_logs: np.ndarray
    rare: DataFrame


def start_parameters(seed: int = 1) -> np.ndarray:
    draw = np.random.default_rng(seed)
    start = np.concatenate([draw.normal(0, 0.1 if len(s) > 1 else 0, np.prod(s)) for s in SIZES]).astype(np.float32)
    start[-CLASSES:] = 0
    return start


def layers(parameters: np.ndarray) -> list[np.ndarray]:
    """Views of the input table, hidden bias, and output weights with the output bias as their last row."""
    ends = np.cumsum([np.prod(s) for s in SIZES])
    return [p.reshape(s) for p, s in zip(np.split(parameters, ends[:-1]), SIZES, strict=True)]


def contexts(texts: pa.ChunkedArray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, their classes, and their neighbours' places in the input table."""
    words = split_words(texts, lower=True)
    entry = (words.hashes % np.uint64(CLASSES)).astype(np.int64)
    edge = np.full(2, -1)
    row, padded = np.r_[edge, words.row, edge], np.r_[edge, entry, edge]
    n, sides = len(entry), []
    for k, shift in enumerate(SHIFTS):
        inside = row[2 + shift : 2 + shift + n] == words.row
        sides.append(k * (CLASSES + 1) + np.where(inside, padded[2 + shift : 2 + shift + n], CLASSES))
    return words, entry, np.stack(sides, 1) if n else np.empty((0, len(SHIFTS)), np.int64)


def predict(model: list[np.ndarray], sides: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each block its rows, hidden values and a one, and a score for each class.

    A score is the logarithm of the class's probability, less a constant of the row.
    """
    table, bias, weights = model
    # Hidden values are from -1 to 1, so this is as far as a score can go.
    is_large = np.abs(weights).sum(0).max() > LARGEST
    for lo in range(0, len(sides), BLOCK):
        rows = slice(lo, lo + BLOCK)
        near = sides[rows]
        hidden = np.ones((len(near), HIDDEN + 1), np.float32)
        inner = table.take(near[:, 0], 0)
        for k in range(1, len(SHIFTS)):
            inner += table.take(near[:, k], 0)
        inner += bias
        np.tanh(inner, out=hidden[:, :-1])
        scores = hidden @ weights
        if is_large:
            scores -= scores.max(1, keepdims=True)
        yield rows, hidden, scores


def log_chances(model: list[np.ndarray], entry: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The logarithm of the probability of each word's own class."""
    logs = np.empty(len(entry), np.float32)
    for rows, _, scores in predict(model, sides):
        own = scores[np.arange(len(scores)), entry[rows]]
        logs[rows] = own - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
    return logs


def learn_batch(model: list[np.ndarray], squares: list[np.ndarray], entry: np.ndarray, sides: np.ndarray, rate: float) -> None:
    """One step of adaptive gradient descent, in place."""
    back = np.empty((len(entry), HIDDEN), np.float32)
    slope = np.zeros((CLASSES, HIDDEN + 1), np.float32)
    turned = np.ascontiguousarray(model[2][:-1].T)
    for rows, hidden, error in predict(model, sides):
        # Rows are divided by their totals only where they are narrow, after the products.
        np.exp(error, out=error)
        total = error @ np.ones(CLASSES, np.float32)
        error[np.arange(len(error)), entry[rows]] -= total
        share = (1 / total / len(entry))[:, None]
        back[rows] = error @ turned * share * (1 - hidden[:, :-1] ** 2)
        slope += error.T @ (hidden * share)
    # Only the rows of the input table that the batch uses have a gradient.
    places = sides.astype(np.int16).ravel()
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    used = places[first]
    # Complex numbers add up two columns at a time.
    pairs = back.take(order // len(SHIFTS), 0).view(np.complex64)
    step = np.add.reduceat(pairs, first).view(np.float32)
    squares[0][used] += step**2
    model[0][used] -= rate * step / (np.sqrt(squares[0][used]) + 1e-6)
    for value, square, step in zip(model[1:], squares[1:], (back.sum(0), np.ascontiguousarray(slope.T)), strict=True):
        square += step**2
        value -= rate * step / (np.sqrt(square) + 1e-6)


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word, n``: the hash of each word of all documents, and how often it occurs."""

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                held.append(split_words(pa.chunked_array([batch["text"].slice(at, ROWS)]), lower=True).hashes)
                if sum(map(len, held)) >= COUNTED:
                    yield tally(held)
                    held = []
        if held:
            yield tally(held)

    rows = docs.select(F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", common: int = COMMON) -> Model:
    """A model of all words of all documents."""
    counts = count_words(docs, text).checkpoint()
    totals = np.zeros(CLASSES)
    for row in counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("entry")).agg(F.sum("n").alias("n")).collect():
        totals[row.entry] = row.n
    is_common = F.col("n") * common >= float(totals.sum())
    found = counts.where(is_common).toPandas()
    # The last hash stands for no word; it gives every search a place to end.
    words = np.append(found["word"].to_numpy(np.int64).view(np.uint64), np.uint64(2**64 - 1))
    logs, order = np.append(np.log(found["n"].to_numpy(float)), 0), np.argsort(words)
    rare = counts.where(~is_common & (F.col("n") > 1)).select("word", F.log("n").alias("log_count"))
    return Model(learn_classes(docs, text), totals, words[order], logs[order], rare)


def learn_classes(docs: DataFrame, text: str, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """Parameters learnt from every word of all documents, each in one of the rounds."""
    parameters = start_parameters()
    rows = docs.select(F.col(text).cast("binary").alias("text"))
    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = parameters, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, words = start.copy(), 0
            model, squares = layers(own), [np.zeros(s, np.float32) for s in SIZES]
            held: list[tuple[np.ndarray, np.ndarray]] = []
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    found, entry, sides = contexts(pa.chunked_array([batch["text"].slice(at, ROWS)]))
                    due = found.position % rounds == turn
                    held.append((entry[due], sides[due]))
                    if sum(len(e) for e, _ in held) < BATCH:
                        continue
                    entry, sides = (np.concatenate(x) for x in zip(*held, strict=True))
                    held, words = [], words + len(entry)
                    for lo in range(0, len(entry), BATCH):
                        learn_batch(model, squares, entry[lo : lo + BATCH], sides[lo : lo + BATCH], rate)
            if held and (rest := sum(len(e) for e, _ in held)):
                learn_batch(model, squares, *(np.concatenate(x) for x in zip(*held, strict=True)), rate)
                words += rest
            if words:
                part = int(own.view(np.uint32).sum(dtype=np.uint64) % GROUPS)
                yield pa.RecordBatch.from_pydict({"part": [part], "words": [float(words)], "parameters": [own.tobytes()]})

        # Two steps of averaging keep the models that one task or the driver holds few.
        models = rows.mapInArrow(learn, TRAINED).groupBy("part").applyInArrow(average, TRAINED)
        total, mean = 0.0, np.zeros(len(parameters))
        for row in models.toLocalIterator():
            total += row.words
            mean += row.words * np.frombuffer(row.parameters, np.float32)
        if total:
            parameters = (mean / total).astype(np.float32)
    return parameters


def average(models: pa.Table) -> pa.Table:
    """One model from several, weighted by the words each has seen."""
    words = models["words"].to_numpy()
    mean = sum(w * np.frombuffer(p.as_py(), np.float32) for w, p in zip(words, models["parameters"], strict=True)) / words.sum()
    return pa.table({"part": models["part"][:1], "words": [words.sum()], "parameters": [mean.astype(np.float32).tobytes()]})


def places_of_words(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """A row for each word, with the place of each of its occurrences."""
    word, place = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(word)
    word, place = word[order], place[order]
    first = np.flatnonzero(np.diff(word, prepend=word[:1] - 1))
    places = pa.ListArray.from_arrays(np.append(first, len(word)).astype(np.int32), place)
    none = [pa.nulls(len(first), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
    rows = pa.RecordBatch.from_arrays([pa.array(word[first]), places, *none], SCORED_NAMES)
    for at in range(0, len(first), SENT):
        yield rows.slice(at, SENT)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word``: how predictable each document's words are.

    Null and empty texts have no words, a likelihood of 0 and no value per word.
    Equal texts have equal scores, up to rounding. A word that the corpus lacks
    counts like one that it has once. An empty table gives an empty table. Further
    columns are ignored.
    """
    parameters, totals, common, common_logs, rare = model

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, shares = layers(parameters), -np.log(totals + 1)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found, entry, sides = contexts(pa.chunked_array([part["text"]]))
                at_common = np.searchsorted(common, found.hashes)
                is_common = common[at_common] == found.hashes
                logs = shares[entry] + np.where(is_common, common_logs[at_common], 0)
                logs += log_chances(network, entry, sides)
                words = np.bincount(found.row, minlength=part.num_rows).astype(np.int64)
                total = np.bincount(found.row, logs, part.num_rows)
                place = part["place"].to_numpy()
                alone = pa.ListArray.from_arrays(np.arange(len(place) + 1, dtype=np.int32), place)
                yield pa.RecordBatch.from_arrays([part["place"], alone, part["doc_id"], pa.array(words), pa.array(total)], SCORED_NAMES)
                # The counts of these words are still to come.
                held.append((found.hashes[~is_common].view(np.int64), place[found.row[~is_common]]))
                if sum(len(word) for word, _ in held) >= COUNTED:
                    yield from places_of_words(held)
                    held = []
        if held:
            yield from places_of_words(held)

    rows = docs.select(
        F.monotonically_increasing_id().alias("place"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("binary").alias("text"),
    )
    is_document = F.col("n_words").isNotNull()
    scored = (
        rows.mapInArrow(scores, SCORED)
        .join(rare, "word", "left")
        .where(is_document | F.col("log_count").isNotNull())
        .withColumn("log_likelihood", F.when(is_document, F.col("log_likelihood")).otherwise(F.col("log_count")))
        .select(F.explode("places").alias("place"), "doc_id", "n_words", "log_likelihood")
        .groupBy("place")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("log_likelihood").alias("log_likelihood"))
        .drop("place")
    )
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
