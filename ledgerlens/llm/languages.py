"""Tell the language of web pages from all evidence about them.

The text of a page gives a likelihood for each language, by counts of byte
triples over documents of known language. The language that the markup declares
is evidence of its own, weighed by how often declarations agree with texts. The
prior comes from the host: its pages' languages, smoothed by those of its address
suffix, which are smoothed by those of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER

TRIPLES = 4096
CHUNK_BYTES = 1 << 20
NOT_TEXT = re.compile(rb"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
TEXT_WEIGHT = 0.1  # neighbouring triples overlap, so they count as less than one observation each
RIGHT_PAGES = 5.0  # rightly declared pages of each language that are taken as seen before
HOST_PAGES = 5.0  # pages that the wider prior is worth
UNKNOWN = "und"
DECLARED = r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)"


def triple_counts(text: bytes) -> np.ndarray:
    """Counts of hashed byte triples, letters A to Z in lower case."""
    data, counts = LOWER[np.frombuffer(text, np.uint8)].astype(np.uint32), np.zeros(TRIPLES, np.int64)
    for lo in range(0, len(data) - 2, CHUNK_BYTES):
        x = data[lo : lo + CHUNK_BYTES + 2]
        code = (x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435769)
        counts += np.bincount(code >> np.uint32(20), minlength=TRIPLES)
    return counts


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs``, and the logarithm of each triple's share in each.

    All documents with a text and a language count. The driver holds one number
    for each language and triple. Without any such document the only language is
    ``und``, undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, data in zip(batch["language"].to_pylist(), batch["text"], strict=True):
                total[name] = total.get(name, 0) + triple_counts(data.as_py())
        for name, counts in total.items():
            triples = np.flatnonzero(counts)
            columns = [pa.array([name] * len(triples), pa.string()), pa.array(triples), pa.array(counts[triples])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "triple", "n"])

    rows = docs.select(F.col(language).alias("language"), F.col(text).cast("binary").alias("text")).dropna()
    rows = rows.mapInArrow(count, "language string, triple long, n long")
    rows = rows.groupBy("language", "triple").agg(F.sum("n")).collect()
    names = sorted({row[0] for row in rows}) or [UNKNOWN]
    counts = np.ones((len(names), TRIPLES))
    for name, triple, n in rows:
        counts[names.index(name), triple] += n
    return names, np.log(counts / counts.sum(1, keepdims=True))


def _share(column: Column, of: Column, prior: Column) -> Column:
    return (F.coalesce(column, F.lit(0.0)) + HOST_PAGES * prior) / (F.coalesce(of, F.lit(0.0)) + HOST_PAGES)


def identify_languages(
    pages: DataFrame, names: list[str], shares: np.ndarray, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """``page_id, language, probability, text_language, declared, host``: the likeliest language.

    A page without text is told by its declaration and host; one without any
    evidence gets the commonest language. A null address is a host of its own.
    Rows that share an id are pages of their own. An empty table gives an empty
    table. Further columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.array([shares @ triple_counts(NOT_TEXT.sub(b" ", x.as_py() or b"")) for x in batch["html"]])
            logs = TEXT_WEIGHT * logs.reshape(batch.num_rows, len(names))
            logs -= np.logaddexp.reduce(logs, axis=1, keepdims=True)
            columns = [batch[c] for c in ("page_id", "host", "suffix", "declared")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(logs), pa.list_(pa.float64()))], ["page_id", "host", "suffix", "declared", "logs"])

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    given = pages.select(
        F.col(page_id).alias("page_id"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), DECLARED, 1)).alias("declared"),
        F.col(html).cast("binary").alias("html"),
    )
    kind = pages.select(F.col(page_id).alias("page_id")).schema["page_id"].dataType.simpleString()
    seen = given.mapInArrow(read, f"page_id {kind}, host string, suffix string, declared string, logs array<double>").checkpoint()

    sums = [F.sum(F.exp(F.col("logs")[k])).alias(f"n{k}") for k in range(len(names))]
    array = F.array(*[f"n{k}" for k in range(len(names))])
    by_host = seen.groupBy("host", "suffix").agg(*sums).select("host", "suffix", array.alias("at_host"))
    by_suffix = seen.groupBy("suffix").agg(*sums).select("suffix", array.alias("at_suffix"))
    every = np.array([float(x or 0) for x in seen.agg(*sums).first()]) + 1
    every /= every.sum()
    agree = seen.where(F.col("declared").isin(names)).groupBy("declared").agg(*sums).collect()
    trust = 1 + RIGHT_PAGES * np.eye(len(names))
    for row in agree:
        trust[names.index(row[0])] += np.array(row[1:])
    trust = np.log(trust / trust.sum(0))  # of pages in a language, the share that declares each

    def total(column: str) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda a, b: a + b)

    posterior = []
    for k in range(len(names)):
        wide = _share(F.col("at_suffix")[k], total("at_suffix"), F.lit(float(every[k])))
        prior = F.log(_share(F.col("at_host")[k], total("at_host"), wide))
        said = F.coalesce(*[F.when(F.col("declared") == n, F.lit(float(trust[d, k]))) for d, n in enumerate(names)], F.lit(0.0))
        posterior.append(F.struct((F.col("logs")[k] + said + prior).alias("log"), F.lit(names[k]).alias("name")))
    text_best = F.array_max(F.array(*[F.struct(F.col("logs")[k].alias("log"), F.lit(n).alias("name")) for k, n in enumerate(names)]))
    fused = seen.join(by_host, ["host", "suffix"]).join(by_suffix, "suffix").withColumn("all", F.array(*posterior))
    best = F.array_max("all")
    weight = F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x["log"] - best["log"]))
    return fused.select(
        "page_id", best["name"].alias("language"), (1 / weight).alias("probability"), text_best["name"].alias("text_language"), "declared", "host"
    )
