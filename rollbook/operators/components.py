"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node takes as its root the node with the lowest random priority that it is known to be
connected to, and the graph is contracted to those roots. Each pass removes a constant fraction of the nodes,
so chains of any length take a logarithmic number of passes, and no task ever needs a whole component.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage, stage_with_count

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Given bigint edges (``left``, ``right``), return each ``node`` with a ``root`` that identifies its component."""
    roots_by_pass = []
    while True:
        find_roots = partial(
            _find_roots_in_chunks,
            seed=len(roots_by_pass),
            edges_per_chunk=edges_per_chunk,
        )
        candidates = edges.mapInPandas(
            find_roots, "node bigint, root bigint, priority bigint"
        )
        roots = stage(
            candidates.groupBy("node").agg(F.min_by("root", "priority").alias("root")),
            "roots",
        )
        roots_by_pass.append(roots)
        edges, num_edges = stage_with_count(_contract_edges(edges, roots), "edges")
        if num_edges == 0:
            break

    # Later passes are smaller, so resolve the roots backwards from the last pass.
    components = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        joined = lookup_join(roots, components.toDF("root", "later_root"), ["root"])
        components = joined.select(
            "node", F.coalesce("later_root", "root").alias("root")
        )
    return stage(components, "components") if roots_by_pass else components


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = lookup_join(edges, roots.toDF(endpoint, f"{endpoint}_root"), [endpoint])
    root_columns = ("left_root", "right_root")
    cross_edges = edges.where(F.col("left_root") != F.col("right_root"))
    return cross_edges.select(
        F.least(*root_columns).alias("left"), F.greatest(*root_columns).alias("right")
    ).distinct()


def _find_roots_in_chunks(
    batches: Iterator[pd.DataFrame], seed: int, edges_per_chunk: int
) -> Iterator[pd.DataFrame]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch[["left", "right"]].to_numpy())
        size += len(batch)
        if size >= edges_per_chunk:
            yield _find_roots(np.concatenate(chunk), seed)
            chunk, size = [], 0
    if size:
        yield _find_roots(np.concatenate(chunk), seed)


def _find_roots(edges: np.ndarray, seed: int) -> pd.DataFrame:
    """Map each node to the lowest-priority node reachable through ``edges``."""
    ids = edges.ravel()
    # This hash is a bijection on 64-bit integers, so priorities never tie.
    hashed = pd.util.hash_array(pd.util.hash_array(ids) + np.uint64(seed)).view(
        np.int64
    )
    priorities, first_seen, endpoints = np.unique(
        hashed, return_index=True, return_inverse=True
    )
    nodes = ids[first_seen]
    left = endpoints[0::2]
    right = endpoints[1::2]

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {"node": nodes, "root": nodes[root], "priority": priorities[root]}
    )
