"""Data-quality checks: geometry validity, uniqueness and the delivery contract.

Each check is one aggregate of conditional counts, so a layer is scanned
once however many rules it is checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inventa.functions import udfs as U

WEB_MERCATOR_LIMIT = 20037508.3428


def _convex(ring) -> F.Column:
    """A closed ring of four corners turns the same way at each; then it can't cross itself."""
    turns = []
    for i in range(4):
        a, b, c = ring[i], ring[(i + 1) % 4], ring[(i + 2) % 4]
        turns.append((b.x - a.x) * (c.y - b.y) - (b.y - a.y) * (c.x - b.x))
    return F.coalesce((F.least(*turns) > 0) | (F.greatest(*turns) < 0), F.lit(False))


def geometry_rule_flags(layer: DataFrame, metres: bool, allow_points: bool = False) -> DataFrame:
    """Per row: wrong type, open ring, self-crossing shell ring, coordinates
    outside the layer's reference system."""
    types = ["Polygon", "MultiPolygon"] + (["Point"] if allow_points else [])
    g = F.col("geometry")
    wrong = F.col("geometry").isNull() | ~F.coalesce(F.col("geom_type").isin(*types), F.lit(False))
    is_point = F.col("geom_type") == "Point"
    rings = F.flatten(g)
    open_ring = F.exists(
        rings,
        lambda r: (F.size(r) < 4) | (r[0].x != r[F.size(r) - 1].x) | (r[0].y != r[F.size(r) - 1].y),
    )
    verts = F.flatten(rings)
    if metres:
        bad_v = F.exists(verts, lambda v: (F.abs(v.x) > WEB_MERCATOR_LIMIT) | (F.abs(v.y) > WEB_MERCATOR_LIMIT))
    else:
        bad_v = F.exists(verts, lambda v: (v.x < -180) | (v.x > 180) | (v.y < -90) | (v.y > 90))
    may_cross = F.exists(rings, lambda r: (F.size(r) > 5) | ((F.size(r) == 5) & ~_convex(r)))
    return layer.select(
        wrong.alias("wrong_type"),
        (g.isNotNull() & ~is_point & F.coalesce(open_ring, F.lit(False))).alias("open_ring"),
        (g.isNotNull() & ~is_point & F.coalesce(may_cross, F.lit(False))).alias("_may_cross"),
        g,
        F.coalesce(g.isNotNull() & bad_v, F.lit(False)).alias("out_of_range"),
    )


def check_geometry(layer: DataFrame, name: str, metres: bool, allow_points: bool = False) -> DataFrame:
    """One row of rule-violation counts for a layer. Only outlines that may cross
    themselves are sent to the edge test; triangles and convex quadrilaterals can't."""
    f = geometry_rule_flags(layer, metres, allow_points)
    crossing = U.st_self_crossing(F.when(F.col("_may_cross"), F.col("geometry")))
    return f.agg(
        F.lit(name).alias("layer_table"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("wrong_type").alias("wrong_type"),
        F.count_if("open_ring").alias("open_ring"),
        F.count_if(crossing).alias("self_crossing"),
        F.count_if("out_of_range").alias("out_of_range"),
    )


def check_unique(inventory: DataFrame, key: str = "structure_id") -> DataFrame:
    """Per AOI: rows, distinct building ids and surplus rows (0 when right)."""
    return inventory.groupBy("aoi_ordinal").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct")
    ).withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct"))


LABEL_DOMAINS = {
    "TRAMPOLINE": ("TRUE", "FALSE"), "DECK": ("TRUE", "FALSE"), "POOL": ("TRUE", "FALSE"),
    "ENCLOSURE": ("TRUE", "FALSE"), "SPORTCOURT": ("TRUE", "FALSE"), "PRIMARYSTR": ("TRUE", "FALSE"),
    "ROOFCONDIT_DISCOLORDETECT": ("TRUE", "FALSE"),
    "ROOFSHAPE": ("gable", "hip", "flat", "Unknown"),
    "ROOFMATERI": ("metal", "tile", "membrane", "Unknown"),
    "ROOFSOLAR": ("SOLAR PANEL", "NO SOLAR PANEL"),
    "ROOFWATERHEATER": ("WATER HEATER", "NO WATER HEATER"),
}
REQUIRED = ("BUILDINGS_IDS", "PEID", "PARCELWKT", "ROOFTOPGEO", "CAPTURE_PROJECT", "LAYERNAME", "CHILD_AOI", "geometry")
ZERO_DAMAGE = (
    "CATASTROPHESCORE", "ROOFCONDIT_MISSINGMATERIALPERCEN", "ROOFCONDIT_TARPPERCEN", "ROOFCONDIT_DEBRISPERCENT",
    "ROOFCONDIT_DISCOLORPERCEN", "ROOFCONDIT_DISCOLORSCORE", "HISTOSCORE", "ROOFCONDIT_STRUCTURALDAMAGEPERCEN",
)
NULL_SCORES = ("TRAMPSCR", "DECKSCR", "POOLSCR", "ENCLOSUSCR", "SPORTSCR", "ROOFSHASCR")


def check_contract(inventory: DataFrame, expected_columns: int = 75) -> DataFrame:
    """Rows breaking each delivery rule, one row per rule."""
    cols = [c for c in inventory.columns if c != "aoi_ordinal"]

    def q(c):
        return F.col(f"`{c}`")

    rules = {"column_count": F.lit(len(cols) != expected_columns)}
    rules["required_missing"] = F.lit(False)
    for c in REQUIRED:
        if c in inventory.columns:
            rules["required_missing"] = rules["required_missing"] | q(c).isNull()
    dom = F.lit(False)
    for c, vals in LABEL_DOMAINS.items():
        if c in inventory.columns:
            dom = dom | ~F.coalesce(q(c).isin(*vals), F.lit(False))
    rules["label_domain"] = dom
    rules["score_range"] = (
        ~F.coalesce(q("ROOFCONDIT").between(1.0, 5.0), F.lit(False))
        | ~F.coalesce(q("ROOFTREE").between(0.0, 100.0), F.lit(False))
        | ~F.coalesce(q("DETECTSCR").between(0.0, 1.0), F.lit(False))
        | ~F.coalesce(q("ROOFMATSCR").between(0.0, 1.0), F.lit(False))
    )
    zero = F.lit(False)
    for c in ZERO_DAMAGE:
        zero = zero | ~F.coalesce(q(c) == 0, F.lit(False))
    rules["nonzero_damage"] = zero
    ns = F.lit(False)
    for c in NULL_SCORES:
        ns = ns | q(c).isNotNull()
    rules["score_not_null"] = ns
    agg = inventory.agg(*[F.count_if(v).alias(k) for k, v in rules.items()])
    return agg.unpivot([], list(rules), "rule", "n_violations")
