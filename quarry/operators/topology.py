"""Persistence summaries of small point sets.

Values on a line (a row's measures) have a dimension-0 Vietoris-Rips
diagram that needs no complex: every point is born at 0, components
merge at the gaps between neighbouring sorted values, and one component
never dies. With a scale limit, gaps above it and the surviving component
end at the limit. A line has no loops, so dimension 1 is empty. The
summary is built from array expressions per row, with no shuffle.

Point clouds in the plane (the non-zero pixels of an image) get a full
dimension-0 and dimension-1 Vietoris-Rips computation per cloud inside
``mapInPandas``: clouds are independent, so Spark spreads them over
tasks and never shuffles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def line_lifetimes(values: Column, max_scale: float) -> Column:
    """Dimension-0 lifetimes (death - birth) of points on a line, capped at ``max_scale``.

    Zero-length pairs (equal values) are left out.
    """
    s = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    n = F.size(s)
    gaps = F.zip_with(F.slice(s, F.lit(2), F.greatest(n - 1, F.lit(1))),
                      F.slice(s, F.lit(1), F.greatest(n - 1, F.lit(1))),
                      lambda hi, lo: F.least(hi - lo, F.lit(float(max_scale))))
    gaps = F.when(n >= 2, gaps).otherwise(F.array().cast("array<double>"))
    bars = F.when(n >= 1, F.concat(gaps, F.array(F.lit(float(max_scale))))) \
        .otherwise(F.array().cast("array<double>"))
    return F.filter(bars, lambda life: life > 0)


def lifetime_summary(lifetimes: Column) -> Column:
    """Struct of pair count, total, mean and maximum lifetime (zeros when empty)."""
    total = F.aggregate(lifetimes, F.lit(0.0), lambda acc, x: acc + x)
    pairs = F.size(lifetimes)
    return F.struct(
        pairs.cast("long").alias("pairs"),
        total.alias("total_lifetime"),
        F.when(pairs > 0, total / pairs).otherwise(F.lit(0.0)).alias("mean_lifetime"),
        F.coalesce(F.array_max(lifetimes), F.lit(0.0)).alias("max_lifetime"))


def line_persistence_summary(values: Column, max_scale: float = 3.0) -> Column:
    """Persistence summary of the values of ``values`` taken as points on a line."""
    return lifetime_summary(line_lifetimes(values, max_scale))


# ---------------------------------------------------------------- Rips persistence of small clouds

# Edges whose triangles are looked up at once.
EDGES_AT_ONCE = 2048


def _spanning_forest(n: int, iu: np.ndarray, ju: np.ndarray) -> np.ndarray:
    """Places of the edges, taken in order, that join two components."""
    parent = list(range(n))

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    joins = []
    for e, (a, b) in enumerate(zip(iu.tolist(), ju.tolist(), strict=True)):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            joins.append(e)
            if len(joins) == n - 1:
                break
    return np.array(joins, dtype=np.int64)


def _first_triangles(edge_id: np.ndarray, iu: np.ndarray, ju: np.ndarray) -> np.ndarray:
    """For each edge the first point that closes a triangle of earlier edges with it, or -1."""
    out = np.full(len(iu), -1, dtype=np.int64)
    for start in range(0, len(iu), EDGES_AT_ONCE):
        part = slice(start, start + EDGES_AT_ONCE)
        edges = np.arange(len(iu))[part, None]
        earlier = (edge_id[iu[part]] < edges) & (edge_id[ju[part]] < edges)
        out[part] = np.where(earlier.any(axis=1), earlier.argmax(axis=1), -1)
    return out


def rips_lifetimes(points: np.ndarray, max_scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Lifetimes of the dimension-0 and dimension-1 Vietoris-Rips pairs of a point cloud.

    Only simplices up to ``max_scale`` enter; classes alive at ``max_scale``
    end there. Zero-length pairs are left out.

    Dimension 0 is Kruskal's algorithm over edges sorted by length. For
    dimension 1 a triangle comes in with its latest edge. An edge that is the
    latest of some triangle is filled at once by the first such triangle, a pair
    of length zero. Only the few edges left, which close a cycle but no triangle,
    need the reduction over GF(2): latest edge first, each edge's set of
    triangles is reduced by those of the edges that own its first triangle.
    """
    n = len(points)
    if n == 0:
        return np.zeros(0), np.zeros(0)
    diff = points[:, None, :] - points[None, :, :]
    dist = np.sqrt((diff ** 2).sum(-1))
    iu, ju = np.triu_indices(n, 1)
    keep = dist[iu, ju] <= max_scale
    iu, ju = iu[keep], ju[keep]
    lengths = dist[iu, ju]
    order = np.lexsort((ju, iu, lengths))
    iu, ju, lengths = iu[order], ju[order], lengths[order]

    joins = _spanning_forest(n, iu, ju)
    life0 = np.concatenate([lengths[joins], np.full(n - len(joins), float(max_scale))])
    # Points that no edge joins are behind all edges.
    edge_id = np.full((n, n), len(iu), dtype=np.int64)
    edge_id[iu, ju] = edge_id[ju, iu] = np.arange(len(iu))
    first = _first_triangles(edge_id, iu, ju)
    open_cycles = first < 0
    open_cycles[joins] = False

    def triangles(e: int) -> set[int]:
        """Triangles of an edge, each as its latest edge times ``n`` plus the point opposite."""
        a, b = iu[e], ju[e]
        to_a, to_b = edge_id[a], edge_id[b]
        c = np.flatnonzero((to_a < len(iu)) & (to_b < len(iu)))
        to_a, to_b = to_a[c], to_b[c]
        opposite = np.where(np.maximum(to_a, to_b) < e, c, np.where(to_a > to_b, b, a))
        return set((np.maximum(np.maximum(to_a, to_b), e) * n + opposite).tolist())

    life1, owned = [], {}
    for e in np.flatnonzero(open_cycles)[::-1].tolist():
        column = triangles(e)
        while column:
            earliest = min(column)
            latest_edge, opposite = divmod(earliest, n)
            if first[latest_edge] == opposite:
                column ^= triangles(latest_edge)
            elif earliest in owned:
                column ^= owned[earliest]
            else:
                owned[earliest] = column
                life1.append(lengths[latest_edge] - lengths[e])
                break
        else:
            life1.append(max_scale - lengths[e])
    life1 = np.asarray(life1, dtype=float)
    return life0[life0 > 0], life1[life1 > 1e-12]


def image_cloud(pixels, height: int = 28, width: int = 28) -> np.ndarray:
    """1-based (row, column) coordinates of the non-zero pixels of a row-major image."""
    grid = np.asarray(pixels, dtype=float).reshape(height, width)
    r, c = np.nonzero(grid)
    return np.column_stack([r + 1, c + 1]).astype(float)


PERSISTENCE_SCHEMA = ("scan_id long, dim int, pairs long, total_lifetime double, "
                      "mean_lifetime double")


def image_persistence(batches, id_col: str, pixels_col: str, max_scale: float = 5.0,
                      height: int = 28, width: int = 28):
    """``mapInPandas`` body: per image, dimension-0 and dimension-1 persistence summaries."""
    for pdf in batches:
        out = {"scan_id": [], "dim": [], "pairs": [], "total_lifetime": [], "mean_lifetime": []}
        for sid, pix in zip(pdf[id_col].tolist(), pdf[pixels_col]):
            lives = rips_lifetimes(image_cloud(pix, height, width), max_scale)
            for dim, life in enumerate(lives):
                total = float(life.sum())
                out["scan_id"].append(sid)
                out["dim"].append(dim)
                out["pairs"].append(int(len(life)))
                out["total_lifetime"].append(total)
                out["mean_lifetime"].append(total / len(life) if len(life) else 0.0)
        yield pd.DataFrame(out)
