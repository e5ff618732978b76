"""Exact isotonic regression of hit rates.

The fit is the slope of the lower convex hull of cumulative hits against cumulative trials, and each hull edge is
one pool of adjacent points. Contiguous chunks compute their edges in parallel. Only the first and last edge of each
chunk are collected to the driver, and the fit has converged if they form a convex chain. Otherwise their vertices
are passed to every chunk, which lets a pool span any number of chunks in the next iteration.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordered import INDEX, order_within_groups
from rollbook.sources.scratch import stage

CHUNK_BITS = 18

_Vertex = tuple[int, int]
_EDGE_COLUMNS = ("trials_before", "hits_before", "trials_after", "hits_after")


def isotonic_fit(
    points: DataFrame, x_col: str, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Add ``fitted``, the non-decreasing least-squares fit of the rate of ``hits`` out of ``trials``.

    Expects one row per ``x_col`` value. Each chunk has at most ``2 ** chunk_bits`` points, and each iteration
    collects four vertices per chunk.
    """
    cumulative = (
        order_within_groups(points, [], [x_col])
        .with_running_totals(all_trials=F.col("trials"), all_hits=F.col("hits"))
        .sliced
    )
    chunked = cumulative.select(
        *points.columns,
        "all_trials",
        "all_hits",
        F.shiftright(INDEX, chunk_bits).alias("chunk"),
    )
    schema = ", ".join(
        [chunked.schema.toDDL(), *(f"{name} bigint" for name in _EDGE_COLUMNS)]
    )
    global_hull = []

    def pool_chunk(chunk: pa.Table) -> pa.Table:
        return _with_hull_edges(chunk, global_hull)

    while True:
        pooled = stage(
            chunked.groupBy("chunk").applyInArrow(pool_chunk, schema), "pools"
        )
        boundary_edges = pooled.groupBy("chunk").agg(
            F.array(
                F.min(F.array(*_EDGE_COLUMNS)), F.max(F.array(*_EDGE_COLUMNS))
            ).alias("edges")
        )
        edges = {
            (tuple(edge[:2]), tuple(edge[2:]))
            for row in boundary_edges.collect()
            for edge in row.edges
        }
        global_hull = _lower_hull(
            [*global_hull, *(vertex for edge in edges for vertex in edge)]
        )
        if edges <= set(pairwise(global_hull)):
            break
    slope = (F.col("hits_after") - F.col("hits_before")) / (
        F.col("trials_after") - F.col("trials_before")
    )
    return pooled.select(*points.columns, slope.alias("fitted"))


def _with_hull_edges(chunk: pa.Table, global_hull: Sequence[_Vertex]) -> pa.Table:
    """Add the edge below each point, taken from the combined lower hull of its chunk and ``global_hull``."""
    trials = chunk["all_trials"].to_numpy()
    hits = chunk["all_hits"].to_numpy()
    start = int((trials - chunk["trials"].to_numpy()).min()), int(
        (hits - chunk["hits"].to_numpy()).min()
    )
    hull = np.array(
        _lower_hull([*global_hull, start, *zip(trials.tolist(), hits.tolist())])
    )
    end_indices = np.searchsorted(hull[:, 0], trials)
    edges = np.hstack((hull[end_indices - 1], hull[end_indices]))
    return pa.table([*chunk.columns, *edges.T], [*chunk.column_names, *_EDGE_COLUMNS])


def _lower_hull(vertices: Iterable[_Vertex]) -> list[_Vertex]:
    """Compute the lower convex hull by pooling adjacent violators, using integer arithmetic to avoid rounding."""
    hull = []
    for trials, hits in sorted(set(vertices)):
        while len(hull) > 1:
            (prev_trials, prev_hits), (last_trials, last_hits) = hull[-2:]
            if (last_hits - prev_hits) * (trials - last_trials) < (hits - last_hits) * (
                last_trials - prev_trials
            ):
                break
            hull.pop()
        hull.append((trials, hits))
    return hull
