r"""Personal data in texts: candidates from generous patterns, chosen by boosted trees.

Generators propose spans with high recall, and their spans may overlap: the same digits
can be a phone number and a card. Boosted trees score every candidate by its format and
by the words around it, and each kind has its own threshold, set on examples that the
trees haven't seen so that a given share of the chosen spans is right. Trees and
thresholds become SQL expressions, so a corpus is searched by a scan and windows over
the few rows that candidates give.

Some spans need no judgement: mail addresses, IP addresses, card numbers that pass the
Luhn test and phone numbers that begin with a plus sign. They are always returned, and
chosen candidates that lie inside one are left out. Chosen candidates that overlap are
joined to one span, of the kind with the best score.

Places are counted in code points from 0, ends are exclusive. Nulls count as empty text.
Repeated rows and ids give one result row each. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inventa.llm.rows import with_row_key
from inventa.session import materialize

KINDS = ["email", "ip", "card", "phone", "secret", "iban"]

_DIGITS = "regexp_replace(value, '[^0-9]', '')"


def _luhn_sum(digits: str) -> str:
    """The Luhn sum of a string of digits: from the right, every second one counts double, less 9 if over 9."""
    return (f"aggregate(sequence(1, length({digits})), 0, (s, i) -> s + IF(i % 2 = 1, int(substr({digits}, -i, 1)), "
            f"2 * int(substr({digits}, -i, 1)) - IF(substr({digits}, -i, 1) > '4', 9, 0)))")


_IS_CARD = f"length({_DIGITS}) BETWEEN 13 AND 19 AND {_luhn_sum(_DIGITS)} % 10 = 0"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Patterns of spans that are always kept, and the test that a match must pass. Patterns try each run of characters once.
CERTAIN = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"value rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'"),
    "card": (r"[0-9](?:[ -]?[0-9])++", _IS_CARD),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
}
#: Patterns of candidates for the trees.
GENERATORS = {
    "email": (r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++(?:@| ?[\[(]at[\])] ?)[\p{L}\p{N}-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)++", "true"),
    "ip": (r"(?<![\p{L}\p{N}:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\p{L}\p{N}:])", "true"),
    "card": (r"[0-9](?:[ . -]?[0-9])++", f"length({_DIGITS}) BETWEEN 13 AND 19"),
    "phone": (r"\(?[0-9](?:[ ()./-]{0,3}+[0-9])++", f"length({_DIGITS}) BETWEEN 7 AND 15"),
    "secret": (r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{16,}+", "true"),
    "iban": (r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![\p{L}\p{N}])", "true"),
}
_ALL = [(kind, True, *rule) for kind, rule in CERTAIN.items()] + [(kind, False, *rule) for kind, rule in GENERATORS.items()]

#: Words before a value that make it more or less likely to be personal.
PRIVATE_CUES = "account|call|card|contact|iban|ip|key|login|mail|mobile|password|phone|secret|tel|token"
PUBLIC_CUES = "checksum|commit|file|figure|isbn|issue|order|page|part|price|revision|sha|since|time|total|version"

#: What the trees see of a candidate: its ``value``, what stands ``before`` and ``after`` it, and its ``kind``.
FEATURES = {
    "is_kind": f"array_position(array({', '.join(map(repr, KINDS))}), kind)",
    "size": "length(value)",
    "digits": "regexp_count(value, '[0-9]')",
    "digit_share": "regexp_count(value, '[0-9]') / length(value)",
    "capital_share": r"regexp_count(value, r'\p{Lu}') / length(value)",
    "sign_share": r"regexp_count(value, r'[^\p{L}\p{N}]') / length(value)",
    "digit_groups": "regexp_count(value, '[0-9]+')",
    "letter_groups": r"regexp_count(value, r'\p{L}+')",
    "last_digits": "length(regexp_extract(value, '[0-9]*$', 0))",
    "doubled": r"regexp_count(value, r'(.)\1') / length(value)",
    "luhn": f"IF({_IS_CARD}, 1, 0)",
    "leading_zero": r"IF(value rlike r'^\W*0', 1, 0)",
    "bracket": r"IF(value rlike r'[(\[]', 1, 0)",
    "date": r"IF(value rlike r'^((19|20)[0-9]{2}\D[0-9]{1,2}\D[0-9]{1,2}|[0-9]{1,2}\D[0-9]{1,2}\D(19|20)[0-9]{2})(\D|$)', 1, 0)",
    "private_cue": rf"IF(before rlike r'(?i)\b({PRIVATE_CUES})\W*(\w+\W+)?$', 1, 0)",
    "public_cue": rf"IF(before rlike r'(?i)\b({PUBLIC_CUES})\W*(\w+\W+)?$', 1, 0)",
    "assigned": r"""IF(before rlike r'[=:]\s*["\x27]?$', 1, 0)""",
    "inside": r"IF(before rlike r'[\p{L}\p{N}]$' OR after rlike r'^[\p{L}\p{N}]', 1, 0)",
}

#: Values made up to train on. ``9`` stands for any digit, ``%`` for a hexadecimal one, ``*`` for a
#: digit or letter, ``^`` for a capital and ``~`` for a small letter. Card numbers get a valid last digit.
PRIVATE_VALUES = {
    "email": ["~~~é~~~@~~~~~~~.de", "~~~~.ü~~~@~~~~.example.com", "~~~~~ [at] ~~~~~~ [dot] org", "~~~.~~~~~~(at)~~~~~~(dot)com", "~~~~~99 (at) ~~~~~.net"],
    "ip": ["2001:%%%%:%%%%:%%%%::%%%%", "fe80::%%%%:%%%%:%%%%:%%%%", "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "2a02:%%%:%%%%::9"],
    "card": ["4999.9999.9999.9999", "5999 9999 9999 9999", "3999.999999.99999"],
    "phone": ["(999) 999-9999", "(099) 9999 9999", "099 9999 9999", "0999/999999", "0999 999 999", "999-999-9999", "(9999) 999999"],
    "secret": ["%" * 32, "%" * 40, "*" * 24, "*" * 40, "sk-" + "*" * 32, "AKIA" + "^9^^9^^^9^^9^9^^", "gh~_" + "*" * 36],
    "iban": ["DE99 9999 9999 9999 9999 99", "FR99 9999 9999 99** **** **** 999", "GB99 ^^^^ 9999 9999 9999 99", "NL99^^^^9999999999", "ES9999999999999999999999"],
}
PUBLIC_VALUES = ["~~~~@9.99", "~~~~~@99.99.99", "99:99:99", "9:99:99", "time 99:99:99", "99:99:99:99", "9999999999999999", "order 9999999999999", "999999999999999999",
                 "99.99.2099", "2099-99-99", "99/99/2099", "1999-2099", "9.999.999", "99.999.999", "total 9 999 999", "9999999", "99999999", "part 999-9999-99", "version 9.99.9999",
                 "978-9-9999-9999-9", "isbn 9789999999999", "commit " + "%" * 40, "sha " + "%" * 64, "checksum " + "%" * 32, "~~~~~~-~~~~~~~-2099-~~~~", "file_~~~~~~~_99_~~~~~~",
                 "~~~~~~~~~~~~~~~~~99", "/~~~~/~~~~~~~/~~~~~99", "2099-99-99T99-99-99", "part ^^99 ^^^^ ^^^^ ^^^^", "^^99^^^^~~~~", "^^99 2099 2099", "1.9 2.9 3.9 4.9", "9 99 999 9999"]


def made_up_examples(spark: SparkSession, n: int = 12_000, seed: int = 1) -> DataFrame:
    """``n`` short texts, half of them with one span of ``kind`` from ``start`` to ``end``; in the others these are null."""
    lot = lambda *salt: f"pmod(xxhash64(id, {', '.join(map(str, (seed, *salt)))}), 1000003)"
    filled = lambda text: (f"array_join(transform(split({text}, ''), (c, i) -> CASE c WHEN '9' THEN string({lot('i')} % 10) WHEN '%' THEN substr('0123456789abcdef', 1 + {lot('i')} % 16, 1) "
                           f"WHEN '~' THEN char(97 + {lot('i')} % 26) WHEN '^' THEN char(65 + {lot('i')} % 26) "
                           f"WHEN '*' THEN substr('0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ', 1 + {lot('i')} % 62, 1) ELSE c END), '')")
    choice = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), F.expr(f"int(1 + {lot(salt)} % {len(values)})"))
    rows = spark.range(n).withColumn("kind", F.when(F.col("id") % 2 == 0, choice(KINDS, -1)))
    template = F.coalesce(*(F.when(F.col("kind") == k, choice(v, -2)) for k, v in PRIVATE_VALUES.items()), choice(PUBLIC_VALUES, -2))
    rows = rows.withColumn("template", template).withColumn("value", F.expr(filled("template")))
    stem = f"concat(left({_DIGITS}, length({_DIGITS}) - 1), '0')"
    rows = rows.withColumn("value", F.when(F.col("kind") == "card", F.expr(f"concat(left(value, length(value) - 1), (1000 - {_luhn_sum(stem)}) % 10)")).otherwise(F.col("value")))
    cue = F.when(F.col("kind").isNotNull() & (F.expr(lot(-3)) % 2 == 0), F.concat(choice(PRIVATE_CUES.split("|"), -4), choice([": ", " = \"", " is ", " "], -5))).otherwise("")
    rows = rows.withColumn("before", F.concat(F.expr(filled("'~~~~ ~~~~~~ ~~~ '")), cue))
    start = F.when(F.col("kind").isNotNull(), F.length("before")).cast("long")
    return rows.select(F.concat("before", "value", F.expr(filled("' ~~~~~ ~~~.'"))).alias("text"), "kind", start.alias("start"), (start + F.length("value")).alias("end"))


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def candidates(rows: DataFrame) -> DataFrame:
    """Every match of every pattern in ``rows`` (``key``, ``text``) that passes its test, with its ``kind``,
    whether it is ``certain``, ``start``, ``end``, ``value`` and what stands ``before`` and ``after``."""
    # One row for each pattern; the text is cut at the matches only where there are some.
    found = F.array(*(F.struct(F.lit(i).alias("rule"), F.expr(f"regexp_extract_all(text, {_quoted(p)}, 0)").alias("values")) for i, (_, _, p, _) in enumerate(_ALL)))
    hits = rows.select("key", "text", F.explode(found).alias("f")).select("key", "text", "f.*").where(F.size("values") > 0)
    cut = "CASE rule " + " ".join(f"WHEN {i} THEN split(text, {_quoted(p)}, -1)" for i, (_, _, p, _) in enumerate(_ALL)) + " END"
    hits = hits.select("key", "rule", "values", F.explode(F.array(F.expr(cut))).alias("gaps"))
    parts = F.expr("transform(values, (v, i) -> struct(v AS value, length(gaps[i]) AS gap, right(gaps[i], 40) AS before, left(gaps[i + 1], 1) AS after))")
    each = hits.select("key", "rule", F.posexplode(parts).alias("at", "part")).select("key", "rule", "at", "part.*")
    so_far = Window.partitionBy("key", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn("start", F.col("end") - F.length("value"))
    kind, certain = ("element_at(array(" + ", ".join(repr(r[n]) if n == 0 else str(r[n]) for r in _ALL) + "), rule + 1)" for n in (0, 1))
    passes = "CASE rule " + " ".join(f"WHEN {i} THEN {test}" for i, (*_, test) in enumerate(_ALL)) + " END"
    return each.where(passes).select("key", F.expr(kind).alias("kind"), F.expr(certain).alias("certain"), "start", "end", "value", "before", "after")


def _with_features(spans: DataFrame) -> DataFrame:
    """The generator keeps Spark from computing them again wherever the trees name them."""
    return spans.withColumn("features", F.explode(F.array(F.struct(*(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items())))))


def _tree_sql(node, names: list[str]) -> str:
    if not node.subtreeDepth():
        return f"{node.prediction()!r}D"
    test = f"features.{names[node.split().featureIndex()]} <= {node.split().threshold()!r}D"
    return f"IF({test}, {_tree_sql(node.leftChild(), names)}, {_tree_sql(node.rightChild(), names)})"


@dataclass(frozen=True)
class Detector:
    """The score of a candidate as SQL over its features, and the least score by kind."""

    score: str
    thresholds: dict[str, float]


def fit_detector(examples: DataFrame, precision: float = 0.95, trees: int = 20, depth: int = 4) -> Detector:
    """Fit on ``examples`` like those of :func:`made_up_examples`; some ten thousand are plenty. A
    candidate is right if it covers the marked span. Of a kind for which no threshold gives
    ``precision``, nothing is chosen."""
    rows, key = with_row_key(examples)
    rows = rows.select(F.col(key).alias("key"), "text", F.struct("kind", "start", "end").alias("marked"))
    right = F.expr("coalesce(kind = marked.kind AND start <= marked.start AND end >= marked.end, false)")
    found = _with_features(candidates(rows).where("NOT certain")).join(rows.select("key", "marked"), "key")
    part = F.pmod(F.xxhash64("key"), F.lit(3)) == 0
    known = materialize(found.select("kind", "features", right.cast("double").alias("label"), part.alias("held_out")), "candidates")
    if known.where("NOT held_out").select("label").distinct().count() < 2:
        return Detector("0D", {})
    names = list(FEATURES)
    flat = known.where("NOT held_out").select("label", "features.*")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=5).fit(VectorAssembler(inputCols=names, outputCol="features").transform(flat).select("label", "features"))
    total = " + ".join(f"{w!r}D * {_tree_sql(t._call_java('rootNode'), names)}" for t, w in zip(model.trees, model.treeWeights))
    score = f"1 / (1 + exp(-2 * ({total})))"
    # The share of right spans among all with at least a score; equal scores are chosen together.
    counts = known.where("held_out").groupBy("kind", F.expr(score).alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    good = counts.withColumn("share", F.sum("right").over(above) / F.sum("n").over(above)).where(F.col("share") >= precision)
    return Detector(score, {r.kind: r.least for r in good.groupBy("kind").agg(F.min("score").alias("least")).collect()})


def find_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``score`` of every span, by kind and start."""
    rows, key = with_row_key(docs)
    rows = rows.select(F.col(key).alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scored = _with_features(candidates(rows.select("key", "text"))).withColumn("score", F.when(F.col("certain"), 1.0).otherwise(F.expr(detector.score)))
    least = " ".join(f"WHEN '{k}' THEN {t!r}D" for k, t in detector.thresholds.items())
    chosen = scored.where(F.expr(f"certain OR score >= CASE kind {least} END") if least else F.col("certain")).select("key", "kind", "start", "end", "certain", "score")

    order = Window.partitionBy("key").orderBy("start", F.desc("certain"), F.desc("end"))
    covered = F.max(F.when(F.col("certain"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = chosen.withColumn("covered", covered).where("certain OR covered IS NULL OR covered < end")
    order = Window.partitionBy("key", "certain").orderBy("start", "end", "kind")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("certain") | reached.isNull() | (F.col("start") >= reached), 1).otherwise(0)
    joined = chosen.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = joined.groupBy("key", "certain", "run").agg(
        F.max_by("kind", F.struct("score", (F.col("end") - F.col("start")).alias("size"), "kind")).alias("kind"), F.min("start").alias("start"), F.max("end").alias("end"), F.max("score").alias("score"))
    place = F.expr(f"array_position(array({', '.join(map(repr, KINDS))}), kind)").alias("place")
    listed = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(place, "start", "end", "certain", "kind", "score"))).alias("found"))
    listed = listed.select("key", F.expr("transform(found, s -> struct(s.kind, s.start, s.end, s.certain, s.score))").alias("spans"))
    return rows.select("key", "id").join(listed, "key", "left").select("id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))
