"""Geometry expressions as Spark SQL text.

The same column logic as :mod:`inventa.functions.geometry`, written as SQL
text and turned into a Column with one ``F.expr`` call. Building nested
higher-order expressions call by call costs one JVM round trip per node;
parsing the text costs one. Every function takes and returns SQL text, so
they compose (``area(lonlat_to_mercator(ident("geometry")))``). Values used
more than once are bound with ``let`` (a one-element ``transform``), never
copied, because higher-order functions get no common-subexpression
elimination.
"""

from __future__ import annotations

import itertools
import math

EARTH_RADIUS = 6378137.0
_ids = itertools.count()


def _v(prefix: str = "v") -> str:
    """A fresh lambda variable name."""
    return f"{prefix}{next(_ids)}"


def num(x: float) -> str:
    """A double literal."""
    return f"({float(x)!r}D)".replace("inf", "Infinity")


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def let(expr: str, body) -> str:
    """Evaluate ``expr`` once and pass its variable name to ``body``."""
    t = _v("t")
    return f"element_at(transform(array({expr}), {t} -> {body(t)}), 1)"


def map_vertices(g: str, fn) -> str:
    """Apply ``fn(vertex) -> (x_text, y_text)`` to every vertex."""
    p, r, v = _v("p"), _v("r"), _v("v")
    x, y = fn(v)
    return (f"transform({g}, {p} -> transform({p}, {r} -> transform({r}, {v} -> "
            f"named_struct('x', {x}, 'y', {y}))))")


def merc_x_to_lon(x: str) -> str:
    return f"({x} * {num(180.0 / (math.pi * EARTH_RADIUS))})"


def merc_y_to_lat(y: str) -> str:
    return f"((2.0D * atan(exp({y} / {num(EARTH_RADIUS)})) - {num(math.pi / 2)}) * {num(180.0 / math.pi)})"


def mercator_to_lonlat(g: str) -> str:
    return map_vertices(g, lambda v: (merc_x_to_lon(f"{v}.x"), merc_y_to_lat(f"{v}.y")))


def lonlat_to_mercator(g: str) -> str:
    return map_vertices(g, lambda v: (
        f"({num(EARTH_RADIUS * math.pi / 180.0)} * {v}.x)",
        f"({num(EARTH_RADIUS)} * ln(tan({num(math.pi / 4)} + {v}.y * {num(math.pi / 360)})))"))


def all_vertices(g: str) -> str:
    return f"flatten(flatten({g}))"


def bounds(g: str) -> dict[str, str]:
    vs = all_vertices(g)
    out = {}
    for name, agg, axis in (("xmin", "array_min", "x"), ("ymin", "array_min", "y"),
                            ("xmax", "array_max", "x"), ("ymax", "array_max", "y")):
        v = _v()
        out[name] = f"{agg}(transform({vs}, {v} -> {v}.{axis}))"
    return out


def _ring_sums(r: str) -> str:
    """struct(a2, mx, my): twice the signed area and centroid moments of a
    ring, about its first vertex."""
    a, b, acc, t = _v("a"), _v("b"), _v("acc"), _v("t")
    o = f"{r}[0]"
    terms = (f"zip_with(slice({r}, 1, size({r}) - 1), slice({r}, 2, size({r}) - 1), ({a}, {b}) -> named_struct("
             f"'c', ({a}.x - {o}.x) * ({b}.y - {o}.y) - ({b}.x - {o}.x) * ({a}.y - {o}.y), "
             f"'sx', {a}.x - {o}.x + {b}.x - {o}.x, 'sy', {a}.y - {o}.y + {b}.y - {o}.y))")
    zero = "named_struct('a2', 0.0D, 'mx', 0.0D, 'my', 0.0D)"
    summed = (f"aggregate({terms}, {zero}, ({acc}, {t}) -> named_struct('a2', {acc}.a2 + {t}.c, "
              f"'mx', {acc}.mx + {t}.sx * {t}.c, 'my', {acc}.my + {t}.sy * {t}.c))")
    return f"CASE WHEN size({r}) >= 3 THEN {summed} ELSE {zero} END"


def _ring_stats(g: str) -> str:
    p, r, i = _v("p"), _v("r"), _v("i")
    return (f"flatten(transform({g}, {p} -> transform({p}, ({r}, {i}) -> named_struct("
            f"'s', {_ring_sums(r)}, 'o', {r}[0], 'w', CASE WHEN {i} = 0 THEN 1.0D ELSE -1.0D END))))")


def area(g: str) -> str:
    acc, t = _v("acc"), _v("t")
    return f"aggregate({_ring_stats(g)}, 0.0D, ({acc}, {t}) -> {acc} + {t}.w * abs({t}.s.a2) / 2.0D)"


def area_and_centroid(g: str) -> str:
    acc, t = _v("acc"), _v("t")
    zero = "named_struct('w', 0.0D, 'wx', 0.0D, 'wy', 0.0D)"
    wa = f"({t}.w * abs({t}.s.a2) / 2.0D)"
    sg = f"({t}.w * signum({t}.s.a2) / 6.0D)"
    step = (f"({acc}, {t}) -> named_struct('w', {acc}.w + {wa}, 'wx', {acc}.wx + {wa} * {t}.o.x + {sg} * {t}.s.mx, "
            f"'wy', {acc}.wy + {wa} * {t}.o.y + {sg} * {t}.s.my)")
    tot = f"aggregate({_ring_stats(g)}, {zero}, {step})"
    return let(tot, lambda s: (f"named_struct('area', {s}.w, 'x', CASE WHEN {s}.w != 0 THEN {s}.wx / {s}.w END, "
                               f"'y', CASE WHEN {s}.w != 0 THEN {s}.wy / {s}.w END)"))


def centroid(g: str) -> str:
    return let(area_and_centroid(g), lambda s: f"CASE WHEN {s}.x IS NOT NULL THEN named_struct('x', {s}.x, 'y', {s}.y) END")


def shell_vertex_count(g: str, geom_type: str) -> str:
    return f"CAST(CASE WHEN {geom_type} = 'Polygon' THEN coalesce(size({g}[0][0]), 0) ELSE 0 END AS BIGINT)"


def plain_decimal(x: str) -> str:
    """Shortest round-tripping decimal text of a double, never in exponent
    form (Spark switches to exponent form outside [1e-3, 1e7))."""
    pat = r"'^(-?)(\\d)\\.(\\d+)E(-?\\d+)$'"

    def body(s):
        def with_parts(q):
            sign, digits, e = f"{q}.sign", f"{q}.digits", f"{q}.e"
            nd = f"length({digits})"
            neg = f"concat({sign}, '0.', repeat('0', -{e} - 1), {digits})"
            big = f"concat({sign}, {digits}, repeat('0', {e} + 1 - {nd}))"
            frac = f"concat({sign}, substr({digits}, 1, {e} + 1), '.', substr({digits}, {e} + 2))"
            return f"CASE WHEN {e} < 0 THEN {neg} WHEN {nd} <= {e} + 1 THEN {big} ELSE {frac} END"

        raw = f"regexp_replace(concat(regexp_extract({s}, {pat}, 2), regexp_extract({s}, {pat}, 3)), '0+$', '')"
        parts = (f"named_struct('sign', regexp_extract({s}, {pat}, 1), "
                 f"'digits', CASE WHEN {raw} = '' THEN '0' ELSE {raw} END, "
                 f"'e', CAST(regexp_extract({s}, {pat}, 4) AS INT))")
        expo = let(parts, with_parts)
        return f"CASE WHEN {s} LIKE '%E%' THEN {expo} ELSE regexp_replace({s}, '\\\\.0$', '') END"

    # Nearly all coordinates are fractions in the range that Spark writes plainly; they need no editing.
    plain = f"abs({x}) >= 1e-3D AND abs({x}) < 1e7D AND {x} != floor({x})"
    return f"CASE WHEN {plain} THEN CAST({x} AS STRING) WHEN {x} IS NULL THEN NULL ELSE {let(f'CAST({x} AS STRING)', body)} END"


def _part_wkt(p: str) -> str:
    r, v = _v("r"), _v("v")
    ring = f"concat('(', array_join(transform({r}, {v} -> concat({plain_decimal(f'{v}.x')}, ' ', {plain_decimal(f'{v}.y')})), ', '), ')')"
    return f"concat('(', array_join(transform({p}, {r} -> {ring}), ', '), ')')"


def polygon_wkt(g: str) -> str:
    """POLYGON for one part, MULTIPOLYGON for several; null for null shapes."""
    p = _v("p")

    def body(gg):
        return (f"CASE WHEN {gg} IS NULL THEN CAST(NULL AS STRING) WHEN size({gg}) = 1 THEN concat('POLYGON ', {_part_wkt(f'{gg}[0]')}) "
                f"ELSE concat('MULTIPOLYGON (', array_join(transform({gg}, {p} -> {_part_wkt(p)}), ', '), ')') END")

    return body(g)


def lonlat_to_utm(g: str, zone: str, south: str, alpha, a_k0: float, e: float, fe: float, fn_south: float) -> str:
    """Forward UTM (Krueger series) of every vertex; ``zone`` and ``south``
    are SQL text."""

    def vertex(v):
        def projected(q):
            xi = " + ".join([f"{q}.xp"] + [f"{num(a)} * sin({2 * j}.0D * {q}.xp) * cosh({2 * j}.0D * {q}.ep)"
                                            for j, a in enumerate(alpha, start=1)])
            eta = " + ".join([f"{q}.ep"] + [f"{num(a)} * cos({2 * j}.0D * {q}.xp) * sinh({2 * j}.0D * {q}.ep)"
                                             for j, a in enumerate(alpha, start=1)])
            return (f"named_struct('x', {num(fe)} + {num(a_k0)} * ({eta}), "
                    f"'y', {num(a_k0)} * ({xi}) + CASE WHEN {south} THEN {num(fn_south)} ELSE 0.0D END)")

        def conformal(w):
            return let(f"named_struct('xp', atan2({w}.t, cos({w}.lam)), "
                       f"'ep', atanh(sin({w}.lam) / sqrt(1.0D + {w}.t * {w}.t)))", projected)

        base = (f"named_struct('lam', radians({v}.x - (CAST({zone} AS DOUBLE) * 6.0D - 183.0D)), "
                f"'t', sinh(atanh(sin(radians({v}.y))) - {num(e)} * atanh({num(e)} * sin(radians({v}.y)))))")
        return let(base, conformal)

    p, r, v = _v("p"), _v("r"), _v("v")
    return f"transform({g}, {p} -> transform({p}, {r} -> transform({r}, {v} -> {vertex(v)})))"
