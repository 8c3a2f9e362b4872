"""Batches of shapes: same answers as pair by pair, in far less time."""

import math
import random
import time

import numpy as np

from inventa.functions import kernels as K
from inventa.functions import shapes as SH


def _shape(rng):
    """A made-up shape: none, a point, a rectangle on a grid (perhaps with a hole), or stars."""
    kind = rng.random()
    if kind < 0.1:
        return None if kind < 0.05 else [[([1.0], [2.0])]]
    if kind < 0.5:
        x, y, w, h = (rng.randrange(1, 10) / 2 for _ in range(4))
        box = lambda d: ([x + d, x + w - d, x + w - d, x + d, x + d], [y + d, y + d, y + h - d, y + h - d, y + d])
        return [[box(0.0), box(0.25)][:rng.randrange(1, 3) if min(w, h) > 0.5 else 1]]
    parts = []
    for _ in range(rng.choice((1, 1, 2))):
        x, y, angles = rng.uniform(0, 6), rng.uniform(0, 6), sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.randrange(3, 12)))
        corners = [(x + rng.uniform(1, 3) * math.cos(a), y + rng.uniform(1, 3) * math.sin(a)) for a in angles]
        parts.append([tuple(map(list, zip(*corners, corners[0])))])
    return parts


def test_batches_agree_with_single_pairs(monkeypatch):
    rng = random.Random(3)
    left, right = ([_shape(rng) for _ in range(3000)] for _ in range(2))
    a, b = (SH.Rings.of(K.encode_geoms(shapes)) for shapes in (left, right))
    pairs = list(zip(left, right))
    for block in (SH.BLOCK, 1000):  # also when the work is cut into small blocks
        monkeypatch.setattr(SH, "BLOCK", block)
        assert np.allclose(SH.overlap_areas(a, b), [K.overlap_area(x, y) or 0.0 for x, y in pairs], rtol=1e-12)
        for tol in (0.0, 1e-7):
            assert SH.intersect(a, b, tol).tolist() == [K.intersects(x, y, tol) for x, y in pairs]
    area, x, y = SH.areas(a)
    for k, shape in enumerate(left):
        if shape and area[k]:
            assert np.allclose((area[k], x[k], y[k]), (K.area(shape), *K.centroid(shape)))
