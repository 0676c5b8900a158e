"""Fingerprints of texts that can be updated paragraph by paragraph.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors, modulo 2**16 in the first lanes and 2**32 in the
others. The order of paragraphs doesn't matter, and adding or taking away a
paragraph adds or subtracts its vector. The first lanes come from a
cryptographic digest and tell different texts apart. The others count, with
random signs, the paragraph's 16-byte windows; the cosine between those of two
fingerprints estimates how much the texts have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import mix

DIGEST_LANES = 32
COUNT_LANES = 128
WINDOW = 16
CHUNK_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
DEALT = "block int, guest boolean, doc_id long, text string"
COMPARED = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def vector(text: str) -> np.ndarray:
    """The sum of the vectors of a text's paragraphs, before the modulus."""
    data = text.encode("utf-8", "surrogatepass")
    paragraphs = data.split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=2 * DIGEST_LANES).digest() for p in paragraphs)
    digests = np.frombuffer(digests, "<u2").reshape(-1, DIGEST_LANES)
    out = np.zeros(DIGEST_LANES + COUNT_LANES, np.int64)
    out[:DIGEST_LANES] = digests.sum(0, dtype=np.int64)
    # A paragraph shorter than a window counts as one by its digest.
    lengths = np.fromiter(map(len, paragraphs), np.int64, len(paragraphs))
    short = digests[(lengths > 0) & (lengths < WINDOW), :4]
    _count(np.ascontiguousarray(short).view("<u8").ravel(), out)
    raw = np.frombuffer(data, np.uint8)
    for lo in range(0, len(data) - WINDOW + 1, CHUNK_BYTES):
        part = raw[lo : lo + CHUNK_BYTES + WINDOW - 1]
        n = len(part) - WINDOW + 1
        first = np.ndarray(n, "<u8", part.data, 0, (1,))
        second = np.ndarray(n, "<u8", part.data, 8, (1,))
        breaks = np.r_[0, np.cumsum(part == 10)]
        inside = breaks[WINDOW:] == breaks[:-WINDOW]
        _count(mix(first[inside] * np.uint64(0x9E3779B97F4A7C15) + second[inside]), out)
    return out


def _count(hashes: np.ndarray, out: np.ndarray) -> None:
    lane = (hashes >> np.uint64(57)).astype(np.int64)
    sign = 1 - 2 * (hashes & np.uint64(1)).astype(np.int64)
    out[DIGEST_LANES:] += np.bincount(lane, sign, COUNT_LANES).astype(np.int64)


def replace_end(total: np.ndarray, text: str, keep: int, end: str) -> tuple[str, np.ndarray]:
    """The text with all after ``keep`` characters replaced, and its vector, from the text's own."""
    edited = text[:keep] + end
    same = text.rfind("\n", 0, keep) + 1
    return edited, total - vector(text[same:]) + vector(edited[same:])


def to_string(total: np.ndarray) -> str:
    lanes = total[:DIGEST_LANES].astype("<u2").tobytes() + total[DIGEST_LANES:].astype("<u4").tobytes()
    return base64.b64encode(lanes).decode()


def likeness(a: str, b: str) -> float:
    """About the common part of two fingerprints' texts, from 0 to 1; 1 if they are equal."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f), "<i4", offset=2 * DIGEST_LANES).astype(float) for f in (a, b))
    norm = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / norm, 0, 1)) if norm else 0.0


def _compare(rows: pa.Table) -> Iterator[tuple]:
    """Each document of a block with the one that follows in descending order of ids."""
    lowest = np.iinfo(np.int64).min
    keyed = [
        (guest, -(lowest if key is None else key), text or "", key)
        for guest, key, text in zip(*(rows[c].to_pylist() for c in ("guest", "doc_id", "text")), strict=True)
    ]
    keyed.sort(key=lambda row: row[:3])
    own = sum(not row[0] for row in keyed)
    total = vector(keyed[0][2])
    for k in range(own):
        _, _, text, key = keyed[k]
        following = keyed[k + 1 if k + 1 < len(keyed) else 0][2]
        after = vector(following)
        part = len(text) // 3
        edited, changed = replace_end(total, text, len(text) - part, following[:part])
        prints = to_string(total), to_string(changed)
        yield key, len(text), edited, *prints, likeness(*prints), likeness(prints[0], to_string(after))
        total = after


def compare_neighbours(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next``.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. The edited text has its last third replaced by as many
    characters from the start of the next document.

    Null texts count as empty; a text that stands alone is its own next. Null ids
    come last, and rows with equal ids follow each other in the order of their
    texts. An empty table gives an empty table. Further columns are ignored.

    Texts are shuffled once, in ranges of ids of about 16 MB. The driver holds one
    id for each range; that document also goes to the next range, as a guest.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts = [k / blocks for k in range(1, blocks + 1)]
    cuts = rows.agg(F.percentile_approx("doc_id", parts, 100 * blocks), F.max("doc_id")).first()
    tops = np.unique(np.array([x for x in [*(cuts[0] or []), cuts[1]] if x is not None], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            block = np.searchsorted(tops, ids)
            top = np.flatnonzero(np.isin(ids, tops))
            for at, to, guest in ((None, block, False), (top, (block[top] + 1) % max(1, len(tops)), True)):
                part = batch if at is None else batch.take(pa.array(at))
                flags = pa.array(np.full(len(to), guest))
                yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), flags, *part.columns], ["block", "guest", "doc_id", "text"])

    def compare(block: pa.Table) -> pa.Table:
        names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*_compare(block), strict=True)) or [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return rows.mapInArrow(deal, DEALT).groupBy("block").applyInArrow(compare, COMPARED)
