"""Remove passages that an earlier document already holds.

A passage is a window of ``window`` consecutive words. Hashing every window of
every document would shuffle one hash per word. Instead, windows are found by a
difference cover: a set of residues modulo ``PERIOD`` such that any two
positions have a common shift, under ``PERIOD``, that takes both into the set.
Only anchors, short runs of words at cover positions, are compared across
documents. Two equal windows always share an aligned anchor, so windows without
a shared anchor are unique; the others are extended to full windows and compared.

The work is done in three passes over the same blocks of documents (see
``blocks``): find shared anchors, find the smallest document of each window that
holds one, and cut the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerlens.llm import blocks as bl
from ledgerlens.llm.words import Words, hash_windows, split_words

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
NO_ID = np.iinfo(np.int64).max
WINDOWS = "block long, bucket int, keys binary, ids binary"
KEPT = "doc_id long, n_words long, n_removed long, text string"


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(NO_ID).to_numpy()


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes at which an anchor starts, and the anchors' hashes."""
    size = window - PERIOD + 1
    hashes = hash_windows(words.hashes, size)
    n = len(hashes)
    at = np.flatnonzero(COVER[words.position[:n] % PERIOD] & (words.row[:n] == words.row[size - 1 :][:n]))
    return at, hashes[at]


def _ask_anchors(key: tuple, block: pa.Table, window: int, buckets: int) -> pa.Table:
    words = split_words(block["text"])
    at, hashes = _anchors(words, window)
    order = np.lexsort((words.row[at], hashes))
    hashes, rows = hashes[order], words.row[at][order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    last = np.r_[first[1:], len(hashes)][: len(first)] - 1
    return bl.to_requests(key[0].as_py(), hashes[first], 1 + (rows[first] != rows[last]), buckets)


def _ask_windows(key: tuple, block: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    """Windows that hold a shared anchor, with the smallest id of the block that has them."""
    words, ids = split_words(block["text"]), _ids(block)
    at, hashes = _anchors(words, window)
    shared, counts = bl.read_answers(answers)
    found = np.zeros(len(words.hashes) + 1, np.int64)
    found[at + 1] = bl.look_up(bl.short_keys(hashes, buckets), shared, counts, 0) > 0
    found = np.cumsum(found)
    windows = hash_windows(words.hashes, window)
    n = len(windows)
    whole = words.row[:n] == words.row[window - 1 :][:n]
    at = np.flatnonzero(whole & (found[PERIOD:][:n] > found[:n]))
    order = np.lexsort((ids[words.row[at]], windows[at]))
    keys, owners = windows[at][order], ids[words.row[at]][order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    keys, owners = keys[first], owners[first]
    cuts = np.searchsorted(bl.short_keys(keys, buckets) >> np.uint64(32), np.arange(buckets + 1))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    return pa.table(
        {
            "block": pa.array(np.full(len(full), key[0].as_py(), np.int64)),
            "bucket": pa.array(full.astype(np.int32)),
            "keys": pa.array([keys[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
            "ids": pa.array([owners[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def _answer_windows(requests: pa.Table) -> pa.Table:
    """The smallest document id of each window, for each block that has the window."""
    keys = [np.frombuffer(x, np.uint64) for x in requests["keys"].to_pylist()]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    least = np.full(at.max() + 1, NO_ID)
    np.minimum.at(least, at, np.frombuffer(b"".join(requests["ids"].to_pylist()), np.int64))
    ends = np.cumsum([len(x) for x in keys])[:-1]
    ids = [x.tobytes() for x in np.split(least[at], ends)]
    return requests.set_column(3, "ids", pa.array(ids, pa.binary()))


def _cut(block: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    words, ids = split_words(block["text"]), _ids(block)
    keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), np.uint64)
    least = np.frombuffer(b"".join(answers["ids"].to_pylist()), np.int64)
    order = np.argsort(keys)
    windows = hash_windows(words.hashes, window)
    n, total = len(windows), len(words.hashes)
    repeated = bl.look_up(windows, keys[order], least[order], NO_ID) < ids[words.row[:n]]
    repeated &= words.row[:n] == words.row[window - 1 :][:n]
    at = np.flatnonzero(repeated)
    change = np.zeros(total + 1, np.int64)
    change[at] += 1
    change[at + window] -= 1
    gone = np.cumsum(change)[:total] > 0
    n_words = np.bincount(words.row, minlength=len(ids))
    n_removed = np.bincount(words.row[gone], minlength=len(ids))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": pa.array(n_words.astype(np.int64)),
            "n_removed": pa.array(n_removed.astype(np.int64)),
            "text": pa.array(_kept_texts(words, gone, n_removed), pa.binary()).cast(pa.string()),
            **{name: block[name] for name in block.column_names if name.startswith("keep_")},
        }
    )


def _kept_texts(words: Words, gone: np.ndarray, n_removed: np.ndarray) -> Iterator[bytes]:
    """Each text without its removed words and the white space that follows them."""
    data = words.data.tobytes()
    cuts = np.searchsorted(words.row, np.arange(len(n_removed) + 1))
    for row, removed in enumerate(n_removed):
        lo, hi = int(words.row_starts[row]), int(words.row_starts[row + 1]) - 1
        first, last = cuts[row], cuts[row + 1]
        if not removed:
            yield data[lo:hi]
            continue
        own = gone[first:last]
        turns = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        edges = [lo, *words.starts[first:last][turns[1:]].tolist(), hi]
        yield b"".join(data[edges[k] : edges[k + 1]] for k in range(int(own[0]), len(turns), 2))


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, keep: Sequence[str] = ()
) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the passages of earlier ones.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller id. Runs are judged on the texts as given. What stays
    of a text is unchanged, white space included.

    Null texts count as empty and give ``''``; texts of fewer than ``window``
    words lose nothing. Of repeated texts, the one with the smallest id stays.
    Rows that share an id keep what they share; a null id comes after all others.
    An empty table gives an empty table. Columns named in ``keep`` follow; others
    are ignored. Runs are compared by 64-bit hashes.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    size = bl.text_bytes(docs, text)
    buckets = size // bl.BUCKET_BYTES + 1
    blocks = bl.deal_blocks(docs, doc_id, text, size // bl.BLOCK_BYTES + 1, keep)
    dealt = blocks.groupBy("block")

    def ask_anchors(key: tuple, block: pa.Table) -> pa.Table:
        return _ask_anchors(key, block, window, buckets)

    def ask_windows(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        return _ask_windows(key, block, answers, window, buckets)

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut(block, answers, window)

    anchors = bl.shared_counts(blocks, ask_anchors)
    windows = dealt.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, WINDOWS)
    least = windows.groupBy("bucket").applyInArrow(_answer_windows, WINDOWS)
    schema = StructType([*StructType.fromDDL(KEPT), *[f for f in blocks.schema if f.name.startswith("keep_")]])
    kept = dealt.cogroup(least.groupBy("block")).applyInArrow(cut, schema)
    return kept.withColumnsRenamed({f"keep_{k}": name for k, name in enumerate(keep)})
