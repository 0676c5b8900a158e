"""Link embeddings that point almost the same way, and keep one of each group.

Spherical k-means, fitted on a bounded sample, cuts the vectors of a label into
cells of a few hundred. A vector is compared with the members of its own cell and
of every cell that a link from it can reach, by the cell's border and by its
radius, so no link is lost. Products are computed in blocks.

Neighbouring cells form a region, and a vector is sent once to each region that
holds a cell within its reach. Members and visitors of a region are cut into
chunks, and each pair of chunks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.linking import components_of, local_links
from ledgerlens.llm.ranks import random_place

SAMPLE = 20_000
CELL_ROWS = 300
MOST_CELLS = 4_096  # as many centres as a task compares every vector with; beyond that cells grow
CHUNK_ROWS = 4_000
BLOCK_ROWS = 256
VISITS = "doc long, label string, copies long, vector array<double>, home int, region int, at_home boolean"
FOUND = "doc long, root long, links long"


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors."""
    centres = sample[np.linspace(0, len(sample) - 1, min(cells, len(sample)), dtype=int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Cells(NamedTuple):
    """Unit centres, the region of each, the largest angle of a member to its centre, and that of a link."""

    centres: np.ndarray
    region: np.ndarray
    radius: np.ndarray
    link: float

    def within_reach(self, vectors: np.ndarray, home: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector can have a link into each of the cells."""
        near = np.clip(vectors @ self.centres[cells].T, -1, 1)
        own = self.centres[home]
        # A link crosses a border only if it is long enough to get there.
        length, apart = 2 * np.sin(self.link / 2), np.sqrt(np.maximum(0, 2 - 2 * own @ self.centres[cells].T))
        border = (vectors * own).sum(1)[:, None] - near <= length * apart + 1e-7
        return (home[:, None] == cells) | border & (np.arccos(near) <= self.radius[cells] + self.link + 1e-7)


def _vectors_of(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = rows["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1))


def make_cells(classes: DataFrame, centres: np.ndarray, regions: int, least: float) -> Cells:
    """Cells around ``centres``, with neighbours in one region. Collects one number for each cell."""

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        angle = np.full(len(centres), -1.0)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                near = _vectors_of(batch.slice(at, BLOCK_ROWS)) @ centres.T
                np.maximum.at(angle, near.argmax(1), np.arccos(np.clip(near.max(1), -1, 1)))
        full = np.flatnonzero(angle >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(angle[full])], ["cell", "angle"])

    radius = np.full(len(centres), -np.pi)
    for cell, angle in classes.select("vector").mapInArrow(farthest, "cell long, angle double").groupBy("cell").agg(F.max("angle")).collect():
        radius[cell] = angle
    axis = np.linalg.svd(centres - centres.mean(0), full_matrices=False)[2][0]
    place = np.argsort(np.argsort(centres @ axis, kind="stable"), kind="stable")
    return Cells(centres, (place * regions // len(centres)).astype(np.int32), radius, float(np.arccos(np.clip(least, -1, 1))))


def _visit(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    """A row for each region in which a vector is to be compared."""
    every, regions = np.arange(len(cells.centres)), cells.region.max() + 1
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            vectors = _vectors_of(part)
            home = (vectors @ cells.centres.T).argmax(1)
            row, cell = np.nonzero(cells.within_reach(vectors, home, every))
            row, region = np.divmod(np.unique(row * regions + cells.region[cell]), regions)
            home = home[row]
            added = [pa.array(home.astype(np.int32)), pa.array(region.astype(np.int32)), pa.array(cells.region[home] == region)]
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(row)).columns, *added], [x.split()[0] for x in VISITS.split(", ")])


def _compare(tile: pa.Table, cells: Cells, least: float) -> pa.Table:
    """Links of the visitors of a tile to its members, and what they join."""
    tile = tile.sort_by("doc")
    ids, copies, home = tile["doc"].to_numpy(), tile["copies"].to_numpy(), tile["home"].to_numpy()
    vectors = _vectors_of(tile)
    visitors = np.flatnonzero(tile["visitor"].to_numpy(zero_copy_only=False))
    members = np.flatnonzero(tile["member"].to_numpy(zero_copy_only=False))
    of_cell = {c: members[home[members] == c] for c in np.unique(home[members])}
    names = np.array(list(of_cell), np.int64)
    pairs, links = [], np.zeros(len(ids), np.int64)
    for at in range(0, len(visitors), BLOCK_ROWS):
        rows = visitors[at : at + BLOCK_ROWS]
        reached = cells.within_reach(vectors[rows], home[rows], names)
        for k, own in enumerate(of_cell.values()):
            near = rows[reached[:, k]]
            linked = (vectors[near] @ vectors[own].T >= least) & (ids[near][:, None] != ids[own][None])
            links[near] += linked @ copies[own]
            a, b = np.nonzero(linked)
            pairs.append((near[a], own[b]))
    joined = local_links(ids, pairs)
    counted = np.flatnonzero(links)
    return pa.table(
        {
            "doc": pa.chunked_array([joined["doc"].combine_chunks(), pa.array(ids[counted])]),
            "root": pa.chunked_array([joined["root"].combine_chunks(), pa.array(ids[counted])]),
            "links": pa.array(np.r_[np.zeros(joined.num_rows, np.int64), links[counted]]),
        }
    )


def near_vectors(
    rows: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: groups of vectors with a cosine of ``least`` or more.

    Only vectors with equal labels and equal lengths are compared. A vector that
    is null, empty or zero, or has null or non-finite components, links with
    nothing, and neither does one without a label or id. Equal vectors count as
    linked, but are compared as one. ``component_id`` is the smallest id that
    links lead to; only its row is kept. Rows that share an id are one node. An
    empty table gives an empty table. Further columns are ignored.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists(values, lambda x: x != 0) & F.col(label).isNotNull() & F.col(key).isNotNull()
    given = rows.select(
        F.col(key).cast("long").alias("vec_id"),
        F.when(usable, F.concat_ws(":", F.size(vector), F.col(label).cast("string"))).alias("label"),
        F.when(usable, values).alias("vector"),
    )
    classes = given.where("label is not null").groupBy("label", "vector")
    classes = classes.agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies"))
    classes = classes.select("doc", "label", "copies", "vector").checkpoint()

    found = None
    sizes = classes.groupBy(F.size("vector").alias("size"), "label").count().groupBy("size")
    for size, count, largest in sizes.agg(F.sum("count"), F.max("count")).collect():
        own = classes.where(F.size("vector") == size)
        drawn = own.where(random_place(5, "doc") < SAMPLE / count).select("vector").limit(2 * SAMPLE).collect()
        sample = np.array([row[0] for row in drawn]) if drawn else np.eye(1, size)
        centres = fit_cells(_unit(sample), min(MOST_CELLS, largest // CELL_ROWS + 1))
        cells = make_cells(own, centres, largest // CHUNK_ROWS + 1, least)
        tiles = _found(own, cells, least)
        found = tiles if found is None else found.unionByName(tiles)
    if found is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    counts = found.groupBy("doc").agg(F.sum("links").alias("links"))
    joined = components_of(found.where("root != doc").select("doc", "root"))
    named = classes.join(counts, "doc", "left").join(joined, "doc", "left")
    named = named.select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "doc").alias("component_id")
    )
    return given.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def _found(classes: DataFrame, cells: Cells, least: float) -> DataFrame:
    """Links and joins found in all tiles."""

    def compare(tile: pa.Table) -> pa.Table:
        return _compare(tile, cells, least)

    return _tiles(classes, cells).groupBy("label", "region", "a", "b").applyInArrow(compare, FOUND)


def _tiles(classes: DataFrame, cells: Cells) -> DataFrame:
    """``label, region, a, b`` name a tile; its rows are members of chunk ``a`` or visitors of chunk ``b``, or both.

    A pair of chunks of a region is a tile, so the rows grow with the square of the
    vectors within reach of each other, divided by ``CHUNK_ROWS``.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _visit(batches, cells)

    def chunks(rows: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(rows / CHUNK_ROWS)).cast("int")

    dealt = classes.mapInArrow(visit, VISITS)
    sizes = dealt.groupBy("label", "region").agg(chunks(F.count_if("at_home")).alias("as"), chunks(F.count("*")).alias("bs"))
    dealt = dealt.join(sizes, ["label", "region"])
    a, b = (F.pmod(F.xxhash64("doc", F.lit(n)), f"{x}s").cast("int") for n, x in enumerate("ab"))
    dealt = dealt.withColumns({"own_a": a, "own_b": b})

    def role(a: Column, b: Column) -> Column:
        member = F.col("at_home") & (a == F.col("own_a"))
        return F.struct(a.alias("a"), b.alias("b"), (b == F.col("own_b")).alias("visitor"), member.alias("member"))

    visits = F.transform(F.sequence(F.lit(0), F.col("as") - 1), lambda a: role(a, F.col("own_b")))
    hosts = F.transform(F.sequence(F.lit(0), F.col("bs") - 1), lambda b: role(F.col("own_a"), b))
    roles = F.when(F.col("at_home"), F.array_union(visits, hosts)).otherwise(visits)
    return dealt.withColumn("role", F.explode(roles)).select("label", "region", "role.*", "doc", "copies", "vector", "home")
