"""Exact planar measures and predicates for whole Arrow batches of shapes.

They decide the same as the functions for one pair in :mod:`inventa.functions.kernels`,
but on flat arrays of corners, so that a pair of footprints costs microseconds.
Large products of corners are worked off in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Corners, or pairs of edges, that are held at a time.
BLOCK = 500_000


def _layers(arr) -> tuple:
    """The offsets of parts, rings and corners in a column of shapes, and the coordinates."""
    parts = arr.values
    rings = parts.values
    x, y = (v.to_numpy(zero_copy_only=False) for v in rings.values.flatten())
    return arr.offsets.to_numpy(), parts.offsets.to_numpy(), rings.offsets.to_numpy(), x, y


def map_corners(arr: pa.Array, change: Callable, *values: np.ndarray) -> pa.Array:
    """The shapes with ``x, y = change(x, y, *values)``, where ``values`` hold one value for each shape."""
    if not len(arr):
        return arr
    po, ro, vo, x, y = _layers(arr)
    ends = vo[ro[po]]
    here = slice(ends[0], ends[-1])
    x, y = change(np.ascontiguousarray(x[here]), np.ascontiguousarray(y[here]), *(np.repeat(v, np.diff(ends)) for v in values))
    corners = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(vo[ro[po[0]]:ro[po[-1]] + 1] - ends[0], pa.int32()), corners)
    parts = pa.ListArray.from_arrays(pa.array(ro[po[0]:po[-1] + 1] - ro[po[0]], pa.int32()), rings)
    return pa.ListArray.from_arrays(pa.array(po - po[0], pa.int32()), parts, mask=arr.is_null())


def _runs(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` numbers for each start, one after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


def _blocks(count: np.ndarray) -> Iterator[slice]:
    """Slices whose counts add up to at most ``BLOCK``, or that have one element."""
    ends, at = np.cumsum(count), 0
    while at < len(count):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK, "right")))
        yield slice(at, to)
        at = to


def _sum(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(of, values, n)


@dataclass
class Rings:
    """The rings of some shapes that have corners; a repeated last corner is left out."""

    n: int  # shapes
    x: np.ndarray
    y: np.ndarray
    start: np.ndarray  # first corner of each ring
    count: np.ndarray  # corners of each ring
    shape: np.ndarray
    part: np.ndarray
    hole: np.ndarray

    @classmethod
    def of(cls, arr) -> Rings:
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        if not len(arr):
            none = np.zeros(0, np.int64)
            return cls(0, none * 1.0, none * 1.0, none, none, none, none, none > 0)
        po, ro, vo, x, y = _layers(arr)
        part = np.repeat(np.arange(po[0], po[-1]), np.diff(ro[po[0]:po[-1] + 1]))
        ring = np.arange(ro[po[0]], ro[po[-1]])
        shape = np.repeat(np.arange(len(arr)), np.diff(po))[part - po[0]]
        start, count = vo[ring].astype(np.int64), (vo[ring + 1] - vo[ring]).astype(np.int64)
        real = (count > 0) & arr.is_valid().to_numpy(zero_copy_only=False)[shape]
        part, ring, shape, start, count = (v[real] for v in (part, ring, shape, start, count))
        last = start + count - 1
        count = count - ((count > 1) & (x[start] == x[last]) & (y[start] == y[last]))
        corners = _runs(start, count)
        return cls(len(arr), x[corners], y[corners], np.cumsum(count) - count, count, shape, part, ring != ro[part])

    def where(self, wanted: np.ndarray) -> Rings:
        """Some of the rings; the corners stay."""
        return Rings(self.n, self.x, self.y, *(v[wanted] for v in (self.start, self.count, self.shape, self.part, self.hole)))

    def less(self, x: np.ndarray, y: np.ndarray) -> Rings:
        """Moved so that ``x, y`` of each shape becomes the origin."""
        of = np.repeat(self.shape, self.count)
        return Rings(self.n, self.x - x[of], self.y - y[of], self.start, self.count, self.shape, self.part, self.hole)

    def next(self) -> np.ndarray:
        """For each corner, the one that follows in its ring."""
        after = np.arange(1, len(self.x) + 1)
        after[self.start + self.count - 1] = self.start
        return after

    def signed_areas(self) -> np.ndarray:
        to = self.next()
        return 0.5 * _sum(self.x * self.y[to] - self.x[to] * self.y, np.repeat(np.arange(len(self.start)), self.count), len(self.start))

    def boxes(self) -> np.ndarray:
        """``xmin, ymin, xmax, ymax`` of each ring, as four rows."""
        if not len(self.start):
            return np.zeros((4, 0))
        return np.array([f.reduceat(v, self.start) for f in (np.minimum, np.maximum) for v in (self.x, self.y)])

    def shape_boxes(self) -> np.ndarray:
        """The same of each shape; a shape without corners has an inverted box."""
        out = np.repeat([[np.inf], [np.inf], [-np.inf], [-np.inf]], self.n, 1)
        if len(self.start):
            first = np.flatnonzero(np.diff(self.shape, prepend=-1))
            for k, (f, row) in enumerate(zip((np.minimum, np.minimum, np.maximum, np.maximum), self.boxes())):
                out[k, self.shape[first]] = f.reduceat(row, first)
        return out

    def of_shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """For each shape, its first ring and how many it has."""
        count = np.bincount(self.shape, minlength=self.n)
        return np.cumsum(count) - count, count


def _apart(a: np.ndarray, b: np.ndarray, tol: float = 0.0) -> np.ndarray:
    return (a[0] > b[2] + tol) | (b[0] > a[2] + tol) | (a[1] > b[3] + tol) | (b[1] > a[3] + tol)


def areas(a: Rings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planar area of each shape, holes subtracted, and its centroid (NaN without an area)."""
    ring, to, ox, oy = np.repeat(np.arange(len(a.start)), a.count), a.next(), a.x[a.start], a.y[a.start]
    x, y = a.x - ox[ring], a.y - oy[ring]
    cross = x * y[to] - x[to] * y
    twice = _sum(cross, ring, len(a.start))
    sign = np.where(a.hole, -1.0, 1.0)
    size = sign * np.abs(0.5 * twice)
    area = _sum(size, a.shape, a.n)
    middle = (_sum(size * o + sign * np.sign(twice) / 6.0 * _sum((v + v[to]) * cross, ring, len(a.start)), a.shape, a.n) for o, v in ((ox, x), (oy, y)))
    return area, *(np.divide(m, area, out=np.full(a.n, np.nan), where=area != 0) for m in middle)


def _clip(x, y, of, edge) -> tuple:
    """Rings cut by a line each, keeping what lies to its left (Sutherland-Hodgman).
    ``of`` tells the ring of each corner, ``edge`` two points of the line of each ring."""
    first = np.flatnonzero(np.diff(of, prepend=-1))
    before = np.arange(-1, len(of) - 1)
    before[first] = np.append(first[1:], len(of)) - 1
    px, py, qx, qy = edge
    side = (qx - px)[of] * (y - py[of]) - (qy - py)[of] * (x - px[of])
    inside = side >= 0
    crossed = inside != inside[before]
    count = crossed.astype(np.int64) + inside
    at = np.cumsum(count) - count
    new_x, new_y = np.empty(count.sum()), np.empty(count.sum())
    s = before[crossed]
    t = side[s] / (side[s] - side[crossed])
    new_x[at[crossed]], new_y[at[crossed]] = x[s] + t * (x[crossed] - x[s]), y[s] + t * (y[crossed] - y[s])
    kept = (at + crossed)[inside]
    new_x[kept], new_y[kept] = x[inside], y[inside]
    return new_x, new_y, np.repeat(of, count)


def overlap_areas(a: Rings, b: Rings) -> np.ndarray:
    """For each pair of polygonal shapes, the area that they share (holes excluded).

    Each ring of ``b`` is written as a signed fan of triangles; every ring of ``a`` is clipped
    against each triangle and the signed areas are summed. Coordinates are taken from the
    lower left corner of ``a``, to keep precision.
    """
    x, y = (np.where(np.isfinite(v), v, 0.0) for v in a.shape_boxes()[:2])
    a, b = a.less(x, y), b.less(x, y)
    area_a, area_b = a.signed_areas(), b.signed_areas()
    box_a, box_b = a.boxes(), b.boxes()
    real_a, real_b = (a.count > 2) & (area_a != 0), (b.count > 2) & (area_b != 0)
    first, count = b.of_shapes()
    ra, rb = np.repeat(np.arange(len(a.start)), count[a.shape]), _runs(first[a.shape], count[a.shape])
    met = real_a[ra] & real_b[rb] & ~_apart(box_a[:, ra], box_b[:, rb])
    ra, rb = ra[met], rb[met]
    shared = np.zeros(len(ra))
    fan = np.repeat(np.arange(len(ra)), b.count[rb] - 2)  # the pair of rings of each triangle
    o = b.start[rb][fan]
    p = _runs(b.start[rb] + 1, b.count[rb] - 2)
    turn = (b.x[p] - b.x[o]) * (b.y[p + 1] - b.y[o]) - (b.y[p] - b.y[o]) * (b.x[p + 1] - b.x[o])
    corners = [np.array([v[o], v[p], v[p + 1]]) for v in (b.x, b.y)]
    near = (turn != 0) & ~_apart(box_a[:, ra[fan]], np.array([f(v, 0) for f in (np.min, np.max) for v in corners]))
    fan, turn, (tx, ty) = fan[near], turn[near], (v[:, near] for v in corners)
    left = turn > 0
    tx, ty = (np.array([v[0], np.where(left, v[1], v[2]), np.where(left, v[2], v[1])]) for v in (tx, ty))
    size = np.zeros(len(fan))
    for block in _blocks(a.count[ra[fan]]):
        ring = ra[fan[block]]
        corner = _runs(a.start[ring], a.count[ring])
        cut = a.x[corner], a.y[corner], np.repeat(np.arange(len(ring)), a.count[ring])
        for k in range(3):
            cut = _clip(*cut, (tx[k, block], ty[k, block], tx[(k + 1) % 3, block], ty[(k + 1) % 3, block]))
        cx, cy, of = cut
        first = np.flatnonzero(np.diff(of, prepend=-1))
        to = np.arange(1, len(of) + 1)
        to[np.append(first[1:], len(of))[:len(first)] - 1] = first
        size[block] = 0.5 * _sum(cx * cy[to] - cx[to] * cy, of, len(ring))
    shared = _sum(np.where(left, size, -size), fan, len(ra))
    sign = np.where(a.hole[ra], -1.0, 1.0) * np.where(b.hole[rb], -1.0, 1.0) * np.sign(area_a[ra]) * np.sign(area_b[rb])
    return np.maximum(_sum(sign * shared, a.shape[ra], a.n), 0.0)


def _from_segment(px, py, ax, ay, bx, by) -> np.ndarray:
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / np.where(length == 0, 1.0, length), 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _cross(ax, ay, bx, by, cx, cy) -> np.ndarray:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _edge_boxes(edge: np.ndarray) -> np.ndarray:
    return np.concatenate([np.minimum(edge[:2], edge[2:]), np.maximum(edge[:2], edge[2:])])


def _edges_near(a: Rings, box: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges that come near the box of their shape's counterpart, as ``x, y, x, y`` in rows, and their shapes."""
    to, of = a.next(), np.repeat(a.shape, a.count)
    edge = np.array([a.x, a.y, a.x[to], a.y[to]])
    near = ~_apart(_edge_boxes(edge), box[:, of], tol)
    return edge[:, near], of[near]


def _boundaries_meet(a: Rings, b: Rings, box_a: np.ndarray, box_b: np.ndarray, tol: float) -> np.ndarray:
    (ea, sa), (eb, sb) = _edges_near(a, box_b, tol), _edges_near(b, box_a, tol)
    count = np.bincount(sb, minlength=b.n)
    first, met = np.cumsum(count) - count, np.zeros(a.n, bool)
    around_a, around_b = _edge_boxes(ea), _edge_boxes(eb)
    for block in _blocks(count[sa]):
        many = count[sa[block]]
        i, j = np.repeat(np.arange(len(sa))[block], many), _runs(first[sa[block]], many)
        near = ~_apart(around_a[:, i], around_b[:, j], tol)
        i, j = i[near], j[near]
        (ax, ay, bx, by), (cx, cy, dx, dy) = ea[:, i], eb[:, j]
        d1, d2 = _cross(cx, cy, dx, dy, ax, ay), _cross(cx, cy, dx, dy, bx, by)
        d3, d4 = _cross(ax, ay, bx, by, cx, cy), _cross(ax, ay, bx, by, dx, dy)
        hit = (np.sign(d1) * np.sign(d2) < 0) & (np.sign(d3) * np.sign(d4) < 0)
        for ends in ((ax, ay, cx, cy, dx, dy), (bx, by, cx, cy, dx, dy), (cx, cy, ax, ay, bx, by), (dx, dy, ax, ay, bx, by)):
            hit |= _from_segment(*ends) <= tol
        met[sa[i[hit]]] = True
    return met


def _starts_inside(a: Rings, b: Rings) -> np.ndarray:
    """Shapes of ``a`` of which a part begins inside ``b``; boundaries are known to be apart."""
    point = np.flatnonzero(~a.hole)
    first, count = b.of_shapes()
    many = count[a.shape[point]]
    p, ring = np.repeat(point, many), _runs(first[a.shape[point]], many)
    inside = np.zeros(len(p), bool)
    to = b.next()
    for block in _blocks(b.count[ring]):
        r, n = ring[block], b.count[ring[block]]
        j = _runs(b.start[r], n)
        i, x, y = to[j], np.repeat(a.x[a.start[p[block]]], n), np.repeat(a.y[a.start[p[block]]], n)
        over = (b.y[i] > y) != (b.y[j] > y)
        cut = b.x[j] + (y - b.y[j]) * (b.x[i] - b.x[j]) / np.where(over, b.y[i] - b.y[j], 1.0)
        inside[block] = np.bincount(np.repeat(np.arange(len(r)), n), over & (x < cut), len(r)) % 2 == 1
    # A part holds the point if its shell does and none of its holes.
    part = np.cumsum((np.diff(p, prepend=-1) != 0) | (np.diff(b.part[ring], prepend=-1) != 0)) - 1
    shell, hole = (np.bincount(part, inside & kind) > 0 for kind in (~b.hole[ring], b.hole[ring]))
    out = np.zeros(a.n, bool)
    out[a.shape[p[(shell & ~hole)[part]]]] = True
    return out


def intersect(a: Rings, b: Rings, tol: float = 0.0) -> np.ndarray:
    """For each pair, whether the closed areas share a point (within ``tol``)."""
    box_a, box_b = a.shape_boxes(), b.shape_boxes()
    near = ~_apart(box_a, box_b, tol)
    met = _boundaries_meet(a, b, box_a, box_b, tol) & near
    # Where boundaries are apart, each part lies wholly inside or outside the other shape.
    left = near & ~met
    a, b = a.where(left[a.shape]), b.where(left[b.shape])
    return met | _starts_inside(a, b) | _starts_inside(b, a)
