"""Score texts for toxicity by a weighted grammar of clauses.

Words become symbols: insults, threats, people addressed, negations, verbs of
speech. Small transducers, each of which knows one construction, rewrite the
symbols of a clause: an insult that is denied or only quoted loses its force, one
that is aimed at somebody gains, an intention before a threat makes it serious.
They are composed into one machine that reads each clause once. What it writes
decides the score; a word on its own never does.

Which words insult is learnt from labelled documents, as stems, so that all forms
of a word count. The other classes are short lists of function words in English,
German, French and Spanish.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import random_place

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, INTENT, AIMED, MENACE, WEAKENED = range(10)

WORDS = {
    TARGET: "you your yours u he she they them him her du dich dir dein deine ihr euch sie tu te toi ton ta vous votre tú ti tu usted ustedes vosotros",
    NEGATION: "not no never isn aren wasn don doesn nicht kein keine nie niemals ne pas jamais nunca jamás",
    SPEECH: "said says say called calls quoted wrote sagte sagt nannte schrieb dit disait écrit appelé dijo dice llamó escribió",
    INTENT: "will shall gonna going ll werde werden wird vais va allons voy vamos va",
    THREAT: "kill hurt murder shoot stab destroy töten umbringen erschießen tuer frapper abattre matar golpear destruir",
    INSULT: "bastard bastards arschloch connard connards cabrón cabrones",
}
CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: How likely a clause is meant as written, by what the grammar makes of it.
FORCE = {INSULT: 0.9, AIMED: 1.0, MENACE: 0.9, WEAKENED: 0.1}

SHORTEST, LONGEST = 3, 12
EVIDENCE = 34.0  # twice the log-likelihood ratio; among a million stems chance reaches it once in hundreds of corpora
LIFT = 20.0  # a stem is at least so many times as frequent in toxic documents
SKETCHES = 6

Step = Callable[[int, int], tuple[int, int]]


class Model(NamedTuple):
    """How surely each learnt stem, and each listed insult, marks a toxic document."""

    stems: dict[str, float]


def _reported(state: int, symbol: int) -> tuple[int, int]:
    """After a verb of speech, insults and threats of the clause are somebody else's."""
    return int(state or symbol == SPEECH), WEAKENED if state and symbol in (INSULT, THREAT) else symbol


def _negated(state: int, symbol: int) -> tuple[int, int]:
    """A negation reaches three words on."""
    following = 3 if symbol == NEGATION else max(0, state - 1)
    return following, WEAKENED if state and symbol in (INSULT, THREAT) else symbol


def _threatened(state: int, symbol: int) -> tuple[int, int]:
    """Intention, then a threat within three words, then a target within three more."""
    if symbol == INTENT:
        return 3, symbol
    if symbol == THREAT and 0 < state <= 3:
        return 6, symbol
    if symbol == TARGET and state > 3:
        return 0, MENACE
    return (state - 1 if state not in (0, 4) else 0), symbol


def _aimed(state: int, symbol: int) -> tuple[int, int]:
    """An insult within three words after its target, or just before it."""
    if symbol == INSULT:
        return 4, AIMED if 0 < state <= 3 else INSULT
    if symbol == TARGET:
        return 3, AIMED if state == 4 else symbol
    return (state - 1 if 0 < state <= 3 else 0), symbol


def compose(steps: Iterable[Step]) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], int]]:
    """One machine that does what the transducers do in turn: state and symbol to state and symbol."""
    steps = list(steps)
    start = (0,) * len(steps)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for given in (OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, INTENT):
            symbol, following = given, []
            for own, step in zip(state, steps, strict=True):
                after, symbol = step(own, symbol)
                following.append(after)
            table[state, given] = (tuple(following), symbol)
            if (tuple(following), OTHER) not in table and tuple(following) not in open_states:
                open_states.append(tuple(following))
    return table


GRAMMAR = compose([_reported, _negated, _threatened, _aimed])


def scorer(model: Model) -> Callable[[str | None], float]:
    """A function that scores one text, from 0 to 1."""
    symbols = {word: kind for kind, words in WORDS.items() for word in words.split()}
    stem = "|".join(sorted(model.stems, key=lambda x: (-len(x), x))) or r"(?!)"
    insult = re.compile(stem)
    listed = "|".join(word for word, kind in symbols.items() if kind in (INSULT, THREAT))
    loaded = re.compile(rf"(?<![^\W\d_])(?:{stem}|(?:{listed})(?![^\W\d_]))")

    def score(text: str | None) -> float:
        text = (text or "").lower()
        if not loaded.search(text):
            return 0.0
        clean = 1.0
        for clause in CLAUSE_END.split(text):
            if not loaded.search(clause):
                continue
            state, sure = (0,) * 4, 1.0
            for word in WORD.findall(clause):
                found = insult.match(word)
                symbol = INSULT if found else symbols.get(word, OTHER)
                state, symbol = GRAMMAR[state, symbol]
                sure = model.stems[found.group()] if found else sure
                clean *= 1 - FORCE.get(symbol, 0.0) * (1.0 if symbol == MENACE else sure)
        return 1 - clean

    return score


def _sketched(sample: DataFrame) -> DataFrame:
    """Add ``weight``: one for a text of its own, little for each of many near copies.

    Near copies share most of a few minimum hashes of their word triples.
    """
    triple = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))), lambda k: F.xxhash64(F.slice("words", k, 3)))
    least = F.transform(F.sequence(F.lit(1), F.lit(SKETCHES)), lambda k: F.array_min(F.transform("triples", lambda x: F.xxhash64(x, k))))
    sketches = sample.withColumn("triples", triple).select("row", F.posexplode(least))
    sharing = sketches.groupBy("pos", "col").agg(F.count("*").alias("n"))
    weights = sketches.join(sharing, ["pos", "col"]).groupBy("row").agg((1 / F.max("n")).alias("weight"))
    return sample.join(weights, "row")


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", per_label: int = 3000
) -> Model:
    """Learn from about ``per_label`` documents of each label, drawn by a hash of the key.

    A stem counts if it is far more frequent in toxic documents than chance allows.
    Null labels and labelled keys without a document are left out. Without toxic or
    without clean documents only the listed words are known.
    """
    labels = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), (F.col(label) > 0).alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return Model({})
    share = F.when(F.col("toxic"), per_label / sizes[True]).otherwise(per_label / sizes[False])
    sample = labels.where(random_place(4, "_key") < share)
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    sample = docs.select(F.col(key).alias("_key"), words.alias("words")).join(F.broadcast(sample), "_key").where(F.size("words") > 0)
    sample = _sketched(sample.select(F.monotonically_increasing_id().alias("row"), "toxic", "words").checkpoint()).checkpoint()

    def stems(word: Column) -> Column:
        lengths = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length(word), F.lit(LONGEST))))
        return F.transform(lengths, lambda k: F.left(word, k))

    own = F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), stems)))
    weight = [F.sum(F.when(F.col("toxic") == x, F.col("weight")).otherwise(0.0)).alias(name) for x, name in ((True, "a"), (False, "b"))]
    total = sample.agg(*weight).first()
    if not total["a"] or not total["b"]:
        return Model({})
    counts = sample.select("toxic", "weight", F.explode(own).alias("stem")).groupBy("stem").agg(*weight)
    both, of_all = F.col("a") + F.col("b"), total["a"] + total["b"]
    surprise = [F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) * of_all / (both * total[x]))).otherwise(0.0) for x in "ab"]
    counts = counts.withColumn("evidence", 2 * (surprise[0] + surprise[1]))
    found = counts.where((F.col("evidence") > EVIDENCE) & (F.col("a") / total["a"] >= LIFT * F.col("b") / total["b"])).collect()
    chosen: dict[str, float] = {}
    for row in sorted(found, key=lambda x: (-round(x["evidence"], 6), -len(x["stem"]), x["stem"])):
        if not any(row["stem"].startswith(x) or x.startswith(row["stem"]) for x in chosen):
            toxic = row["a"] / total["a"] * sizes[True]
            chosen[row["stem"]] = toxic / (toxic + (row["b"] + 0.5) / total["b"] * sizes[False])
    return Model(chosen)


def toxicity_score(model: Model, text: str = "text") -> Column:
    """A column with the score of each text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        one = scorer(model)
        return pa.array([one(x.as_py()) for x in texts], pa.float64())

    return score(F.col(text))


def score_toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: from 0 to 1, higher where a text is likelier toxic.

    Null and empty texts and those without insults or threats score 0. Equal texts
    have equal scores. An empty table gives an empty table. Further columns are
    ignored.
    """
    return docs.select(F.col(key).alias("doc_id"), toxicity_score(model, text).alias("score"))
