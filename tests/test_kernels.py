"""Exact planar predicates on hand-built shapes rectangles alone cannot cover."""

import math
import random

from inventa.functions import kernels as K


def sq(x0, y0, x1, y1, holes=()):
    ring = ([x0, x1, x1, x0, x0], [y0, y0, y1, y1, y0])
    return [[ring, *holes]]


def pt(x, y):
    return [[([x], [y])]]


def test_touching_edges_and_corners_meet():
    assert K.intersects(sq(0, 0, 1, 1), sq(1, 0, 2, 1))
    assert K.intersects(sq(0, 0, 1, 1), sq(1, 1, 2, 2))
    assert not K.intersects(sq(0, 0, 1, 1), sq(1.0001, 0, 2, 1))


def test_containment_either_way_meets():
    assert K.intersects(sq(0, 0, 10, 10), sq(4, 4, 5, 5))
    assert K.intersects(sq(4, 4, 5, 5), sq(0, 0, 10, 10))


def test_hole_is_outside():
    hole = ([2, 8, 8, 2, 2], [2, 2, 8, 8, 2])
    donut = sq(0, 0, 10, 10, holes=[hole])
    assert not K.intersects(donut, sq(4, 4, 5, 5))
    assert K.intersects(donut, sq(4, 4, 9, 5))


def test_concave_notch():
    # U shape: the notch between the arms is outside.
    u = [[([0, 3, 3, 2, 2, 1, 1, 0, 0], [0, 0, 3, 3, 1, 1, 3, 3, 0])]]
    assert not K.intersects(u, sq(1.2, 1.5, 1.8, 2.5))
    assert K.intersects(u, sq(0.2, 1.5, 0.8, 2.5))


def test_overlap_area_is_symmetric_and_bounded():
    a, b = sq(0, 0, 2, 2), sq(1, 1, 3, 4)
    assert abs(K.overlap_area(a, b) - 1.0) < 1e-12
    assert abs(K.overlap_area(b, a) - 1.0) < 1e-12
    assert K.overlap_area(sq(0, 0, 1, 1), sq(1, 0, 2, 1)) == 0.0
    u = [[([0, 3, 3, 2, 2, 1, 1, 0, 0], [0, 0, 3, 3, 1, 1, 3, 3, 0])]]
    assert abs(K.overlap_area(u, sq(0, 0, 3, 3)) - K.area(u)) < 1e-12
    assert abs(K.area(u) - 7.0) < 1e-12


def test_overlap_with_hole_excluded():
    hole = ([2, 8, 8, 2, 2], [2, 2, 8, 8, 2])
    donut = sq(0, 0, 10, 10, holes=[hole])
    assert abs(K.overlap_area(donut, sq(0, 0, 10, 10)) - 64.0) < 1e-9
    assert abs(K.overlap_area(donut, sq(1, 1, 3, 3)) - 3.0) < 1e-9


def test_contains_excludes_boundary_points():
    p = sq(0, 0, 10, 10)
    assert K.contains(p, pt(5, 5))
    assert not K.contains(p, pt(10, 5))
    assert not K.contains(p, pt(11, 5))
    assert K.contains(p, sq(1, 1, 2, 2))
    assert K.contains(p, sq(0, 0, 2, 2))
    assert not K.contains(p, sq(9, 9, 11, 11))


def test_distance_to_point():
    assert K.distance_to_point(sq(0, 0, 1, 1), 0.5, 0.5) == 0.0
    assert abs(K.distance_to_point(sq(0, 0, 1, 1), 3.0, 0.5) - 2.0) < 1e-12
    assert abs(K.distance_to_point(sq(0, 0, 1, 1), 4.0, 5.0) - 5.0) < 1e-12


def test_self_crossing_ring():
    assert K.ring_self_crosses([0, 2, 2, 0, 0], [0, 2, 0, 2, 0])
    assert not K.ring_self_crosses([0, 2, 2, 0, 0], [0, 0, 2, 2, 0])


def test_arrow_round_trip():
    shapes = [None, sq(0, 0, 1, 1), sq(0, 0, 10, 10, holes=[([2, 8, 8, 2, 2], [2, 2, 8, 8, 2])]) + sq(20, 20, 21, 21)]
    assert K.decode_geoms(K.encode_geoms(shapes)) == shapes


def test_self_crossing_equals_comparing_all_edges():
    rnd = random.Random(6)
    for _ in range(400):
        n = rnd.randint(3, 9)
        ring = [(rnd.randint(0, 8), rnd.randint(0, 8)) for _ in range(n)]
        if any(a == b for a, b in zip(ring, ring[1:] + ring[:1])):
            continue
        edges = list(zip(ring, ring[1:] + ring[:1]))
        apart = [(i, j) for i in range(n) for j in range(i + 2, n) if (i, j) != (0, n - 1)]
        want = any(K._seg_seg(*edges[i][0], *edges[i][1], *edges[j][0], *edges[j][1]) == 0 for i, j in apart)
        assert K.ring_self_crosses(*zip(*ring, ring[0])) == want, ring


def test_long_ring_in_seconds():
    turn = [2 * math.pi * i / 100_000 for i in range(100_000)]
    xs, ys = [math.cos(t) for t in turn], [math.sin(t) for t in turn]
    assert not K.ring_self_crosses([*xs, xs[0]], [*ys, ys[0]])
    xs[5], xs[60_000] = xs[60_000], xs[5]
    assert K.ring_self_crosses([*xs, xs[0]], [*ys, ys[0]])
