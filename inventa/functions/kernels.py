"""Exact planar geometry predicates for one pair of shapes at a time.

These helpers run inside Arrow-batched UDFs on executors, after a Spark
grid join has reduced the work to candidate pairs whose boxes meet. A
shape is decoded from the stored nested-array layout into a list of parts;
a part is a list of rings (ring 0 is the shell, later rings are holes);
a ring is a pair ``(xs, ys)`` of coordinate lists, normally closed.

All predicates treat shapes as closed areas: touching counts, holes are
outside. ``tol`` is the distance below which two boundaries are taken to
touch.
"""

from __future__ import annotations

import math

import pyarrow as pa


def decode_geoms(arr) -> list:
    """Decode an Arrow ``list<list<list<struct<x,y>>>>`` column to Python shapes."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return []
    valid = arr.is_valid().to_numpy(zero_copy_only=False)
    po = arr.offsets.to_numpy()
    parts = arr.values
    ro = parts.offsets.to_numpy()
    rings = parts.values
    vo = rings.offsets.to_numpy()
    verts = rings.values.flatten()
    xs = verts[0].to_numpy(zero_copy_only=False).tolist()
    ys = verts[1].to_numpy(zero_copy_only=False).tolist()
    out = []
    for i in range(n):
        if not valid[i]:
            out.append(None)
            continue
        geom = []
        for p in range(po[i], po[i + 1]):
            part = []
            for r in range(ro[p], ro[p + 1]):
                a, b = vo[r], vo[r + 1]
                part.append((xs[a:b], ys[a:b]))
            geom.append(part)
        out.append(geom)
    return out


def encode_geoms(geoms) -> pa.Array:
    """Encode Python shapes (or None) as an Arrow ``list<list<list<struct<x,y>>>>``
    column, built from flat buffers rather than per-vertex objects."""
    import numpy as np

    po, ro, vo = [0], [0], [0]
    xs, ys, valid = [], [], []
    for g in geoms:
        valid.append(g is not None)
        if g is not None:
            for part in g:
                for rx, ry in part:
                    xs.extend(rx)
                    ys.extend(ry)
                    vo.append(len(xs))
                ro.append(len(vo) - 1)
        po.append(len(ro) - 1)
    pt = pa.StructArray.from_arrays([pa.array(np.asarray(xs, dtype=float)), pa.array(np.asarray(ys, dtype=float))],
                                    names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(vo, type=pa.int32()), pt)
    parts = pa.ListArray.from_arrays(pa.array(ro, type=pa.int32()), rings)
    mask = pa.array([not v for v in valid], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(po, type=pa.int32()), parts, mask=mask)


def bbox(geom):
    xmin = ymin = math.inf
    xmax = ymax = -math.inf
    for part in geom:
        for xs, ys in part:
            if xs:
                xmin = min(xmin, min(xs))
                xmax = max(xmax, max(xs))
                ymin = min(ymin, min(ys))
                ymax = max(ymax, max(ys))
    return xmin, ymin, xmax, ymax


def _pt_seg(px, py, ax, ay, bx, by):
    dx = bx - ax
    dy = by - ay
    L = dx * dx + dy * dy
    if L == 0.0:
        return math.hypot(px - ax, py - ay)
    t = ((px - ax) * dx + (py - ay) * dy) / L
    if t < 0.0:
        t = 0.0
    elif t > 1.0:
        t = 1.0
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _cross(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _seg_seg(ax, ay, bx, by, cx, cy, dx, dy):
    """Least distance between two closed segments."""
    d1 = _cross(cx, cy, dx, dy, ax, ay)
    d2 = _cross(cx, cy, dx, dy, bx, by)
    d3 = _cross(ax, ay, bx, by, cx, cy)
    d4 = _cross(ax, ay, bx, by, dx, dy)
    if ((d1 > 0 and d2 < 0) or (d1 < 0 and d2 > 0)) and (
        (d3 > 0 and d4 < 0) or (d3 < 0 and d4 > 0)
    ):
        return 0.0
    return min(
        _pt_seg(ax, ay, cx, cy, dx, dy),
        _pt_seg(bx, by, cx, cy, dx, dy),
        _pt_seg(cx, cy, ax, ay, bx, by),
        _pt_seg(dx, dy, ax, ay, bx, by),
    )


def _edges(geom):
    for part in geom:
        for xs, ys in part:
            n = len(xs)
            for i in range(n - 1):
                yield xs[i], ys[i], xs[i + 1], ys[i + 1]
            if n > 1 and (xs[0] != xs[-1] or ys[0] != ys[-1]):
                yield xs[-1], ys[-1], xs[0], ys[0]


def _near_edges(geom, box, tol):
    bx0, by0, bx1, by1 = box
    out = []
    for e in _edges(geom):
        ax, ay, cx, cy = e
        if (
            min(ax, cx) - tol <= bx1
            and max(ax, cx) + tol >= bx0
            and min(ay, cy) - tol <= by1
            and max(ay, cy) + tol >= by0
        ):
            out.append(e)
    return out


def point_in_ring(px, py, xs, ys, tol):
    """0 outside, 1 inside, 2 within ``tol`` of the ring."""
    inside = False
    n = len(xs)
    j = n - 1
    for i in range(n):
        xi, yi, xj, yj = xs[i], ys[i], xs[j], ys[j]
        if (
            min(xi, xj) - tol <= px <= max(xi, xj) + tol
            and min(yi, yj) - tol <= py <= max(yi, yj) + tol
            and _pt_seg(px, py, xj, yj, xi, yi) <= tol
        ):
            return 2
        if (yi > py) != (yj > py):
            xint = xj + (py - yj) * (xi - xj) / (yi - yj)
            if px < xint:
                inside = not inside
        j = i
    return 1 if inside else 0


def point_in_geom(px, py, geom, tol=0.0):
    """0 outside, 1 in the interior, 2 on the boundary (within ``tol``)."""
    for part in geom:
        if not part:
            continue
        xs, ys = part[0]
        r = point_in_ring(px, py, xs, ys, tol)
        if r == 0:
            continue
        if r == 2:
            return 2
        in_hole = False
        for hx, hy in part[1:]:
            h = point_in_ring(px, py, hx, hy, tol)
            if h == 2:
                return 2
            if h == 1:
                in_hole = True
                break
        if not in_hole:
            return 1
    return 0


def _boxes_apart(a, b, tol):
    return a[0] > b[2] + tol or b[0] > a[2] + tol or a[1] > b[3] + tol or b[1] > a[3] + tol


def boundaries_meet(a, b, tol, box_a=None, box_b=None):
    box_a = box_a or bbox(a)
    box_b = box_b or bbox(b)
    ea = _near_edges(a, box_b, tol)
    if not ea:
        return False
    eb = _near_edges(b, box_a, tol)
    for ax, ay, bx, by in ea:
        exmin, exmax = (ax, bx) if ax < bx else (bx, ax)
        eymin, eymax = (ay, by) if ay < by else (by, ay)
        for cx, cy, dx, dy in eb:
            if min(cx, dx) - tol > exmax or max(cx, dx) + tol < exmin:
                continue
            if min(cy, dy) - tol > eymax or max(cy, dy) + tol < eymin:
                continue
            if _seg_seg(ax, ay, bx, by, cx, cy, dx, dy) <= tol:
                return True
    return False


def intersects(a, b, tol=0.0):
    """True when the closed areas of ``a`` and ``b`` share a point."""
    if a is None or b is None:
        return False
    box_a = bbox(a)
    box_b = bbox(b)
    if _boxes_apart(box_a, box_b, tol):
        return False
    if boundaries_meet(a, b, tol, box_a, box_b):
        return True
    # Boundaries are apart, so each part lies wholly inside or outside the other.
    for part in a:
        if part and part[0][0]:
            if point_in_geom(part[0][0][0], part[0][1][0], b, tol):
                return True
    for part in b:
        if part and part[0][0]:
            if point_in_geom(part[0][0][0], part[0][1][0], a, tol):
                return True
    return False


def _ring_pts(xs, ys, ox, oy):
    n = len(xs)
    if n > 1 and xs[0] == xs[-1] and ys[0] == ys[-1]:
        n -= 1
    return [(xs[i] - ox, ys[i] - oy) for i in range(n)]


def _signed_area(pts):
    s = 0.0
    n = len(pts)
    for i in range(n):
        x1, y1 = pts[i]
        x2, y2 = pts[(i + 1) % n]
        s += x1 * y2 - x2 * y1
    return 0.5 * s


def _clip_triangle(poly, tri):
    """Sutherland-Hodgman clip of any simple ring against a CCW triangle."""
    out = poly
    for k in range(3):
        px, py = tri[k]
        qx, qy = tri[(k + 1) % 3]
        inp = out
        if not inp:
            return []
        out = []
        sx, sy = inp[-1]
        sv = (qx - px) * (sy - py) - (qy - py) * (sx - px)
        for ex, ey in inp:
            ev = (qx - px) * (ey - py) - (qy - py) * (ex - px)
            if ev >= 0:
                if sv < 0:
                    t = sv / (sv - ev)
                    out.append((sx + t * (ex - sx), sy + t * (ey - sy)))
                out.append((ex, ey))
            elif sv >= 0:
                t = sv / (sv - ev)
                out.append((sx + t * (ex - sx), sy + t * (ey - sy)))
            sx, sy, sv = ex, ey, ev
    return out


def _pts_box(pts):
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    return min(xs), min(ys), max(xs), max(ys)


def overlap_area(a, b):
    """Area of the intersection of two polygonal shapes (holes excluded).

    Each ring of ``b`` is written as a signed fan of triangles; every ring of
    ``a`` is clipped against each triangle and the signed clip areas summed.
    Coordinates are shifted to a local origin first to keep precision.
    """
    if a is None or b is None:
        return None
    box_a = bbox(a)
    box_b = bbox(b)
    if _boxes_apart(box_a, box_b, 0.0):
        return 0.0
    ox, oy = box_a[0], box_a[1]
    rings_b = []
    for part in b:
        for ib, (xs, ys) in enumerate(part):
            pts = _ring_pts(xs, ys, ox, oy)
            if len(pts) < 3:
                continue
            sb = _signed_area(pts)
            if sb == 0.0:
                continue
            rings_b.append((1.0 if ib == 0 else -1.0, 1.0 if sb > 0 else -1.0, pts, _pts_box(pts)))
    total = 0.0
    for part in a:
        for ia, (xs, ys) in enumerate(part):
            pts_a = _ring_pts(xs, ys, ox, oy)
            if len(pts_a) < 3:
                continue
            sa_val = _signed_area(pts_a)
            if sa_val == 0.0:
                continue
            sa = 1.0 if sa_val > 0 else -1.0
            wa = 1.0 if ia == 0 else -1.0
            ba = _pts_box(pts_a)
            for wb, sb, pts_b, bb in rings_b:
                if _boxes_apart(ba, bb, 0.0):
                    continue
                acc = 0.0
                o = pts_b[0]
                for i in range(1, len(pts_b) - 1):
                    p = pts_b[i]
                    q = pts_b[i + 1]
                    st = _cross(o[0], o[1], p[0], p[1], q[0], q[1])
                    if st == 0.0:
                        continue
                    tri = (o, p, q) if st > 0 else (o, q, p)
                    tx0 = min(o[0], p[0], q[0])
                    tx1 = max(o[0], p[0], q[0])
                    ty0 = min(o[1], p[1], q[1])
                    ty1 = max(o[1], p[1], q[1])
                    if ba[0] > tx1 or ba[2] < tx0 or ba[1] > ty1 or ba[3] < ty0:
                        continue
                    clipped = _clip_triangle(pts_a, tri)
                    if len(clipped) >= 3:
                        acc += (1.0 if st > 0 else -1.0) * _signed_area(clipped)
                total += wa * wb * acc * sa * sb
    return max(total, 0.0)


def area(geom):
    """Planar area, holes subtracted."""
    if geom is None:
        return None
    total = 0.0
    for part in geom:
        for i, (xs, ys) in enumerate(part):
            if not xs:
                continue
            a = abs(_signed_area(_ring_pts(xs, ys, xs[0], ys[0])))
            total += a if i == 0 else -a
    return total


def distance_to_point(geom, px, py):
    """Least planar distance from a point to the closed area (0 inside)."""
    if geom is None:
        return None
    if point_in_geom(px, py, geom, 0.0):
        return 0.0
    best = math.inf
    for ax, ay, bx, by in _edges(geom):
        d = _pt_seg(px, py, ax, ay, bx, by)
        if d < best:
            best = d
    for part in geom:
        for xs, ys in part:
            if len(xs) == 1:
                best = min(best, math.hypot(px - xs[0], py - ys[0]))
    return best


def _is_point(geom):
    return all(len(xs) <= 1 for part in geom for xs, _ in part)


def contains(p, f, tol=0.0):
    """True when every point of ``f`` lies in the closed area of ``p`` and some
    point of ``f`` lies in its interior."""
    if p is None or f is None:
        return False
    if _is_point(f):
        for part in f:
            for xs, ys in part:
                if xs:
                    return point_in_geom(xs[0], ys[0], p, tol) == 1
        return False
    bp = bbox(p)
    bf = bbox(f)
    if bf[0] < bp[0] - tol or bf[1] < bp[1] - tol or bf[2] > bp[2] + tol or bf[3] > bp[3] + tol:
        return False
    interior_hit = False
    for part in f:
        for xs, ys in part:
            for x, y in zip(xs, ys):
                r = point_in_geom(x, y, p, tol)
                if r == 0:
                    return False
                if r == 1:
                    interior_hit = True
    edges_p = _near_edges(p, bf, tol)
    for ax, ay, bx, by in _edges(f):
        r = point_in_geom(0.5 * (ax + bx), 0.5 * (ay + by), p, tol)
        if r == 0:
            return False
        if r == 1:
            interior_hit = True
        for cx, cy, dx, dy in edges_p:
            d1 = _cross(cx, cy, dx, dy, ax, ay)
            d2 = _cross(cx, cy, dx, dy, bx, by)
            d3 = _cross(ax, ay, bx, by, cx, cy)
            d4 = _cross(ax, ay, bx, by, dx, dy)
            if ((d1 > 0 and d2 < 0) or (d1 < 0 and d2 > 0)) and (
                (d3 > 0 and d4 < 0) or (d3 < 0 and d4 > 0)
            ):
                if min(
                    _pt_seg(ax, ay, cx, cy, dx, dy),
                    _pt_seg(bx, by, cx, cy, dx, dy),
                    _pt_seg(cx, cy, ax, ay, bx, by),
                    _pt_seg(dx, dy, ax, ay, bx, by),
                ) > tol:
                    return False
    for part in p:
        for xs, ys in part:
            for x, y in zip(xs, ys):
                if point_in_geom(x, y, f, tol) == 1:
                    return False
    if interior_hit:
        return True
    cx, cy = centroid(f)
    return cx is not None and point_in_geom(cx, cy, p, tol) == 1


def centroid(geom):
    """Area-weighted centroid (holes subtracted); None for zero area."""
    sw = sx = sy = 0.0
    for part in geom:
        for i, (xs, ys) in enumerate(part):
            if not xs:
                continue
            ox, oy = xs[0], ys[0]
            pts = _ring_pts(xs, ys, ox, oy)
            n = len(pts)
            a2 = cx = cy = 0.0
            for k in range(n):
                x1, y1 = pts[k]
                x2, y2 = pts[(k + 1) % n]
                c = x1 * y2 - x2 * y1
                a2 += c
                cx += (x1 + x2) * c
                cy += (y1 + y2) * c
            if a2 == 0.0:
                continue
            w = (1.0 if i == 0 else -1.0) * abs(a2) / 2.0
            sw += w
            sx += w * (ox + cx / (3.0 * a2))
            sy += w * (oy + cy / (3.0 * a2))
    if sw == 0.0:
        return None, None
    return sx / sw, sy / sw


def ring_self_crosses(xs, ys, tol=0.0):
    """True when two non-adjacent edges of a closed ring share a point."""
    pts = [(x, y) for x, y in zip(xs, ys)]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    # Collapse repeated consecutive vertices so zero-length edges do not count.
    clean = []
    for p in pts:
        if not clean or clean[-1] != p:
            clean.append(p)
    if len(clean) > 1 and clean[0] == clean[-1]:
        clean.pop()
    m = len(clean)
    if m < 4:
        return False
    # Sweep over the edges along the axis on which they overlap less; only those met at a time are compared.
    boxes = [(min(a[0], b[0]), min(a[1], b[1]), max(a[0], b[0]), max(a[1], b[1])) for a, b in zip(clean, clean[1:] + clean[:1])]
    x0, y0, x1, y1 = (f(box[k] for box in boxes) for k, f in enumerate((min, min, max, max)))
    along = 0 if sum(box[2] - box[0] for box in boxes) * (y1 - y0) <= sum(box[3] - box[1] for box in boxes) * (x1 - x0) else 1
    met = []
    for i in sorted(range(m), key=lambda i: boxes[i][along]):
        box = boxes[i]
        met = [j for j in met if boxes[j][along + 2] + tol >= box[along]]
        for j in met:
            other = boxes[j]
            if abs(i - j) in (1, m - 1) or other[1 - along] - tol > box[3 - along] or box[1 - along] - tol > other[3 - along]:
                continue
            if _seg_seg(*clean[i], *clean[(i + 1) % m], *clean[j], *clean[(j + 1) % m]) <= tol:
                return True
        met.append(i)
    return False
