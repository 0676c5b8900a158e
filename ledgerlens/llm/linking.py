"""From links found in many tasks to connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.operators.clusters import connected_components


def local_links(ids: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """``doc, root``: one row for each linked id other than the smallest of its component here.

    ``ids`` are sorted; ``pairs`` index into them.
    """
    label = np.arange(len(ids))
    for a, b in pairs:
        while True:
            low = np.minimum(label[a], label[b])
            if (low == label[a]).all() and (low == label[b]).all():
                break
            for x in (label[a], label[b], a, b):
                np.minimum.at(label, x, low)
            while (label != label[label]).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"doc": pa.array(ids[linked]), "root": pa.array(ids[label[linked]])})


def components_of(links: DataFrame) -> DataFrame:
    """``doc, component``: the smallest id reachable from each linked one.

    ``links`` has a row ``doc, root`` for each link.
    """
    links = links.distinct().checkpoint()
    ends = links.unionByName(links.selectExpr("root as doc", "root"))
    return connected_components(ends, "doc", ["root"]).select("doc", "component")
