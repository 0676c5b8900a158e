"""Pack tokenised documents into windows of near-equal length.

Documents are tokenised where they lie. What fills whole windows is cut off
first. The remainders of a stretch of documents are then spread over as few
windows as can hold them by Karmarkar-Karp differencing: every piece starts as
a partial partition of its own, and the two partitions with the largest
imbalance are merged, the fullest windows of one onto the emptiest of the other.
If a window comes out over capacity, the count of windows rises by one.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How byte_bpe_50k splits text before merging bytes, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 1
STRETCH = 32  # windows packed together
ROWS = 64  # texts tokenised together
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def read_ranks(folder: str) -> dict[bytes, int]:
    """The vocabulary of ``byte_bpe_50k`` from a folder of tokenizers."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], np.ndarray]:
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return lambda text: np.append(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32(END_ID))


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each length, so that the windows' sums are near equal."""
    n = len(lengths)
    if windows == 1 or n == 0:
        return np.zeros(n, np.int64)
    # A partial partition has a sum and a node for each window, fullest first. Node k < n is
    # length k, -1 is nothing; later nodes stand for two others.
    left, right, heap = [], [], []
    for k, x in enumerate(lengths.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = x, k
        heap.append((-x, k, sums, nodes))
    heapq.heapify(heap)
    count = n
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, tie, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        merged = np.maximum(nodes, others)
        if len(both):
            left.append(nodes[both])
            right.append(others[both])
            merged[both] = np.arange(count, count + len(both))
            count += len(both)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), tie, sums - sums[-1], merged[order]))
    window = np.full(count, -1)
    nodes = heap[0][3]
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    end = count
    for a, b in zip(reversed(left), reversed(right), strict=True):
        window[a] = window[b] = window[end - len(a) : end]
        end -= len(a)
    return window[:n]


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length; no window holds more than ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, windows)
        if np.bincount(window, lengths).max(initial=0) <= capacity:
            return window
        windows += 1


def _pack_stretch(docs: list[tuple[int | None, np.ndarray]], capacity: int, first_id: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of some documents, in the documents' order, and how many windows they fill."""
    size = np.array([len(ids) for _, ids in docs])
    full = size // capacity
    # Remainders are cut into quarters of a window at most, which lets windows come out even.
    part = capacity // 4
    rest = size - full * capacity
    count = full + -(-rest // part)
    owner = np.repeat(np.arange(len(docs)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    whole = turn < full[owner]
    start = np.where(whole, turn * capacity, full[owner] * capacity + (turn - full[owner]) * part)
    length = np.minimum(size[owner] - start, np.where(whole, capacity, part))
    window = np.empty(len(owner), np.int64)
    window[~whole] = pack(length[~whole], capacity)
    used = int(window[~whole].max(initial=-1)) + 1
    window[whole] = used + np.arange(whole.sum())
    order = np.argsort(window, kind="stable")
    before = np.cumsum(length[order]) - length[order]
    first = np.searchsorted(window[order], window[order])
    offset = np.empty_like(start)
    offset[order] = before - before[first]
    ids = np.concatenate([x for _, x in docs]).astype("<u4", copy=False)
    ends = np.r_[0, np.cumsum(length) * 4].astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    keys = pa.array([key for key, _ in docs], pa.int64()).take(pa.array(owner))
    columns = [keys, start, length, pieces.cast(pa.binary()), size[owner], first_id + window, offset]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names), used + int(whole.sum())


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: pieces of documents in sequences.

    Each text becomes the token ids of ``byte_bpe_50k`` and an end id, 1. ``ids``
    has a piece's ids as little-endian 32-bit numbers; ``start`` counts the ids of
    its document before it, ``offset`` those of its sequence.

    Null and empty texts are the end id alone. Repeated rows are packed like any
    others. An empty table gives an empty table. Further columns are ignored.
    """
    ranks = read_ranks(tokenizer_dir)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                for key, value in zip(rows[0].to_pylist(), rows[1].to_pylist(), strict=True):
                    held.append((key, encode(value or "")))
                    tokens += len(held[-1][1]) % capacity
                    if tokens >= STRETCH * capacity:
                        out, used = _pack_stretch(held, capacity, next_id)
                        next_id += used
                        held, tokens = [], 0
                        yield out
        if held:
            yield _pack_stretch(held, capacity, next_id)[0]

    return docs.selectExpr(f"cast(`{doc_id}` as long)", f"`{text}`").mapInArrow(packed, PIECES)
