"""Statistics over all documents, handed back to the documents that need them.

Documents are dealt into blocks of a few megabytes of text. Each block sends
its distinct hashes, packed into one binary value per bucket of the hash range.
A bucket combines what all blocks say about a hash and answers each of them, so
a hash that occurs in a third of all documents costs one entry per block, not
one per document. The blocks' texts are shuffled once; later steps that group by
the same block reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
REQUEST = "block long, bucket int, keys binary, counts binary"
ANSWER = "block long, bucket int, keys binary, counts binary"


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def deal_blocks(docs: DataFrame, doc_id: str, text: str, blocks: int, keep: Sequence[str] = ()) -> DataFrame:
    """``block, doc_id, text, keep_0...``: texts as bytes, in blocks by a hash of the id."""
    return docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("binary").alias("text"),
        *[F.col(name).alias(f"keep_{k}") for k, name in enumerate(keep)],
    )


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a hash in the high half, its low 32 bits in the low half."""
    low = np.uint64(0xFFFFFFFF)
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32) << np.uint64(32)) | (keys & low)


def to_requests(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket: sorted distinct ``keys`` as short keys, with a count for each."""
    short = short_keys(keys, buckets)
    cuts = np.searchsorted(short >> np.uint64(32), np.arange(buckets + 1))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    low, counts = short.astype(np.uint32), counts.astype(np.uint32)
    return pa.table(
        {
            "block": pa.array(np.full(len(full), block, np.int64)),
            "bucket": pa.array(full.astype(np.int32)),
            "keys": pa.array([low[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
            "counts": pa.array([counts[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def _answer(requests: pa.Table) -> pa.Table:
    """Total counts of the keys that more than one document has, for each asking block."""
    keys = [np.frombuffer(x, np.uint32) for x in requests["keys"].to_pylist()]
    counts = np.frombuffer(b"".join(requests["counts"].to_pylist()), np.uint32)
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, counts)[at].astype(np.uint32)
    sent_keys, sent_counts, end = [], [], 0
    for own in keys:
        end += len(own)
        part = total[end - len(own) : end]
        sent_keys.append(own[part > 1].tobytes())
        sent_counts.append(part[part > 1].tobytes())
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "keys": pa.array(sent_keys, pa.binary()),
            "counts": pa.array(sent_counts, pa.binary()),
        }
    )


def shared_counts(blocks: DataFrame, ask: Callable[[tuple, pa.Table], pa.Table]) -> DataFrame:
    """In how many documents each hash occurs, for hashes of two or more documents.

    ``ask`` turns a block into requests. A hash is known here by its bucket and
    32 bits, so a count can be too high, never too low.
    """
    return blocks.groupBy("block").applyInArrow(ask, REQUEST).groupBy("bucket").applyInArrow(_answer, ANSWER)


def read_answers(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted short keys of the answers to one block, and their counts."""
    keys = [
        np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32)
        for b, k in zip(answers["bucket"].to_pylist(), answers["keys"].to_pylist(), strict=True)
    ]
    counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), np.uint32)
    keys = np.concatenate([np.empty(0, np.uint64), *keys])
    order = np.argsort(keys)
    return keys[order], counts[order]


def look_up(keys: np.ndarray, table: np.ndarray, values: np.ndarray, missing: int) -> np.ndarray:
    """The value of each key in a sorted table, or ``missing``."""
    if not len(table):
        return np.full(len(keys), missing, values.dtype)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], values.dtype.type(missing))
