"""Group documents whose word shingles overlap, by a prefix-filtered Jaccard join.

Shingles are ordered from rare to frequent. Two sets whose Jaccard index reaches
the threshold must share a shingle in short prefixes of that order, so only
prefixes are joined. A shingle that no other document has can't be shared and
isn't sent anywhere, which leaves little to join unless texts are copies.

1. Blocks of documents learn how many documents have each shingle (``blocks``).
2. Documents with equal sets form a class; its smallest id stands for it.
3. Each prefix shingle names its smallest document. Documents that share a
   shingle meet in the group of that document, so near copies that share many
   shingles meet once, not once per shingle.
4. A large group is cut into chunks, and each pair of chunks is a task of its
   own. In it, length, positional and suffix filters pass over the pairs, then
   each pair left is verified once. Only links that join further documents
   leave the task, at most one per document.
5. Linked documents are joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import blocks as bl
from ledgerlens.llm.linking import components_of, local_links
from ledgerlens.llm.words import hash_windows, mix, split_words

CHUNK_SHINGLES = 1 << 19
DOC_COST = 512  # counted for each document besides its shingles, so small sets fill a chunk too
BLOCK_ROWS = 256
SLAB = 4096
PARTS = 16
SETS = "doc_id long, n_shingles long, set_hash long, prefix array<long>, rest binary, last_count long, last_hash long"
LINKS = "doc long, root long"


def _shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted by row and hash."""
    words = split_words(texts, lower=True)
    hashes = hash_windows(words.hashes, size)
    n = len(hashes)
    whole = words.row[:n] == words.row[size - 1 :][:n]
    rows = [words.row[:n][whole]]
    hashes = [hashes[whole]]
    per_row = np.bincount(words.row, minlength=len(texts))
    for length in range(1, size):  # texts too short for one shingle are one as a whole
        short = np.flatnonzero(per_row == length)
        first = np.searchsorted(words.row, short)
        own = np.zeros(len(short), np.uint64)
        for k in range(length):
            own = mix(own + words.hashes[first + k] + np.uint64(k + 1))
        rows.append(short)
        hashes.append(own)
    row, keys = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])][: len(row)]
    return row[new], keys[new]


def _prefixes(block: pa.Table, answers: pa.Table, size: int, percent: int, buckets: int) -> pa.Table:
    """Each document's set size, the shingles it shares from rare to frequent, and its prefix."""
    row, keys = _shingles(block["text"], size)
    table, counts = bl.read_answers(answers)
    count = bl.look_up(bl.short_keys(keys, buckets), table, counts, 1)
    order = np.lexsort((keys, count, row))
    keys, count = keys[order], count[order]
    cuts = np.searchsorted(row, np.arange(block.num_rows + 1))
    out: dict[str, list] = {k: [] for k in ("set_hash", "prefix", "rest", "last_count", "last_hash")}
    mixed = mix(keys + np.uint64(1)).view(np.int64)
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        n = hi - lo
        alone = np.searchsorted(count[lo:hi], 2)
        # With this many of its shingles missing from another set, the threshold can't be reached.
        length = n - -(-percent * n // 100) + 1 if n else 0
        prefix = keys[lo + alone : lo + max(alone, length)]
        out["set_hash"].append(int(mixed[lo:hi].sum()))
        out["prefix"].append(prefix.view(np.int64))
        out["rest"].append(keys[lo + length : hi].tobytes() if len(prefix) else None)
        out["last_count"].append(int(count[lo + length - 1]) if n else 0)
        out["last_hash"].append(int(keys[lo + length - 1].view(np.int64)) if n else 0)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": pa.array(np.diff(cuts).astype(np.int64)),
            "set_hash": pa.array(out["set_hash"], pa.int64()),
            "prefix": pa.array(out["prefix"], pa.list_(pa.int64())),
            "rest": pa.array(out["rest"], pa.binary()),
            "last_count": pa.array(out["last_count"], pa.int64()),
            "last_hash": pa.array(out["last_hash"], pa.int64()),
        }
    )


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each set of ``b``."""
    flat = np.concatenate([np.empty(0, np.uint64), *a, *b])
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in (*a, *b)])
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int((count > 1).sum()), SLAB):
        lo, hi = np.searchsorted(column, [start, start + SLAB])
        has = np.zeros((len(a) + len(b), SLAB), np.float32)
        has[row[lo:hi], column[lo:hi] - start] = 1
        out += has[: len(a)] @ has[len(a) :].T
    return out


def _link_pairs(group: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of one pair of chunks."""
    group = group.sort_by("doc")
    docs, n = group["doc"].to_numpy(), group["n_shingles"].to_numpy()
    prefix = [np.array(x, np.int64).view(np.uint64) for x in group["prefix"].to_pylist()]
    sets = [np.r_[p, np.frombuffer(x, np.uint64)] for p, x in zip(prefix, group["rest"].to_pylist(), strict=True)]
    last = np.stack([group["last_count"].to_numpy().view(np.uint64), group["last_hash"].to_numpy().view(np.uint64)])
    rank = np.empty(len(docs), np.int64)
    rank[np.lexsort((last[1], last[0]))] = np.arange(len(docs))
    rest = n - (n - -(-percent * n // 100) + 1)
    parts = np.stack([np.bincount((s >> np.uint64(60)).astype(np.int64), minlength=PARTS) for s in sets])
    side, low, high = group["chunk"].to_numpy(), group["low"][0].as_py(), group["high"][0].as_py()
    left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
    pairs = []
    for start in range(0, len(left), BLOCK_ROWS):
        i = left[start : start + BLOCK_ROWS]
        j = right[right > i[0]] if low == high else right
        if not len(j):
            break
        na, nb = n[i][:, None], n[j][None, :]
        need = -(-percent * (na + nb) // (100 + percent))
        common = _overlaps([prefix[x] for x in i], [prefix[x] for x in j])
        # Length filter: the smaller set can't fill the larger. Positional filter: what the
        # prefixes share, and the rest of the set whose prefix ends first, bound the overlap.
        left_first = rank[i][:, None] <= rank[j][None, :]
        bound = common + np.where(left_first, rest[i][:, None], rest[j][None, :])
        maybe = (common > 0) & (np.minimum(na, nb) >= need) & (bound >= need)
        # Suffix filter: cut both sets by hash; each part shares at most the smaller count.
        most = sum(np.minimum(parts[i, p][:, None], parts[j, p][None, :]) for p in range(PARTS))
        maybe &= most >= need
        rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
        if not len(rows):
            continue
        exact = _overlaps([sets[x] for x in i[rows]], [sets[x] for x in j[columns]])
        cell = np.ix_(rows, columns)
        linked = (exact >= need[cell]) & maybe[cell]
        a, b = np.nonzero(linked)
        pairs.append((i[rows][a], j[columns][b]))
    return local_links(docs, pairs)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents in groups of near copies.

    A document's set holds its distinct runs of ``size`` words, with A to Z in
    lower case; a text of fewer words is one run as a whole. Two documents are
    linked if the common part of their sets is at least ``percent`` hundredths of
    the union. ``component_id`` is the smallest id that links lead to.

    Null and empty texts have no shingles and are linked with nothing. Copies are
    one class and are never paired. Rows that share an id give a row each, and
    count as linked. A null id gives a null component unless the text has a near
    copy with an id. An empty table gives an empty table. Further columns are
    ignored. Sets are compared by 64-bit hashes of their shingles.
    """
    total = bl.text_bytes(docs, text)
    buckets = total // bl.BUCKET_BYTES + 1
    blocks = bl.deal_blocks(docs, doc_id, text, total // bl.BLOCK_BYTES + 1)

    def ask(key: tuple, block: pa.Table) -> pa.Table:
        keys, counts = np.unique(_shingles(block["text"], size)[1], return_counts=True)
        return bl.to_requests(key[0].as_py(), keys, counts, buckets)

    def prefixes(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _prefixes(block, answers, size, percent, buckets)

    def link(group: pa.Table) -> pa.Table:
        return _link_pairs(group, percent)

    counts = bl.shared_counts(blocks, ask)
    sets = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(prefixes, SETS).checkpoint()

    class_key = ["set_hash", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*class_key).agg(F.min("doc_id").alias("doc"))
    heads = sets.where("rest is not null").withColumnRenamed("doc_id", "doc").join(classes, "doc", "left_semi")
    tokens = heads.select("doc", "n_shingles", F.explode("prefix").alias("token"))
    first = tokens.groupBy("token").agg(F.min("doc").alias("home"), F.max("doc").alias("last"))
    members = tokens.join(first.where("last > home"), "token").select("home", "doc", "n_shingles").distinct()
    cost = F.sum(F.col("n_shingles") + DOC_COST)
    sizes = members.groupBy("home").agg(F.ceil(cost / CHUNK_SHINGLES).cast("int").alias("chunks"))
    dealt = members.join(sizes, "home").withColumn("chunk", F.pmod(F.xxhash64("doc"), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "home", "doc", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")
    )
    carried = heads.drop("set_hash")
    links = dealt.join(carried, "doc").groupBy("home", "low", "high").applyInArrow(link, LINKS)
    joined = components_of(links)
    named = classes.join(joined, "doc", "left").select(
        *class_key, F.coalesce("component", "doc").alias("component_id")
    )
    return sets.select("doc_id", *class_key).join(named, class_key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
