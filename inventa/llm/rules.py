"""A text quality score from a sparse ensemble of rules.

A small random forest is grown on statistics of labelled texts. Every path in its
trees is a rule: a conjunction of thresholds. A logistic model with a lasso
penalty weighs the rules and drops most of them; what remains is compiled into one
SQL expression, so scoring is a plain scan.

Nulls count as empty text. Labels other than 0 and 1, and labels without a text,
are ignored. With labels of one kind only, or none, every text gets the share of
ones (0.5 without labels).
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inventa.llm.rows import unused_name
from inventa.session import materialize

#: Statistics of a text ``t``; counts are taken as a share of its characters.
STATISTICS = {
    "length": "ln(1 + length(t))",
    "capitals": r"regexp_count(t, '\\p{Lu}') / greatest(1, length(t))",
    "digits": r"regexp_count(t, '[0-9]') / greatest(1, length(t))",
    "signs": r"regexp_count(t, '[^\\p{L}\\p{N}\\s.,]') / greatest(1, length(t))",
    "doubled_signs": r"regexp_count(t, '([^\\p{L}\\p{N}\\s])\\1') / greatest(1, length(t))",
    "bars": "(length(t) - length(replace(t, '|', ''))) / greatest(1, length(t))",
    "lines": r"(length(t) - length(replace(t, '\n', ''))) / greatest(1, length(t))",
    "spaces": "(length(t) - length(replace(t, ' ', ''))) / greatest(1, length(t))",
    "distinct_words": "size(array_distinct(split(t, ' '))) / size(split(t, ' '))",
    "distinct_lines": r"size(array_distinct(split(t, '\n'))) / size(split(t, '\n'))",
}


def with_statistics(df: DataFrame, text_col: str) -> tuple[DataFrame, str]:
    """``df`` with a struct of statistics, and its name. The generator keeps Spark
    from computing them again wherever a score names them."""
    name, row = unused_name(df, "statistics"), unused_name(df, "row")
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias(row), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    found = F.struct(*(F.expr(e).cast("double").alias(n) for n, e in STATISTICS.items()))
    return rows.select(row, F.explode(F.array(found)).alias(name)).select(f"{row}.*", name), name


def _paths(node, names: list[str], path: tuple[str, ...] = ()) -> set[tuple[str, ...]]:
    """The conditions on the way to every node below the root of a tree."""
    found = {path} if path else set()
    if node.subtreeDepth():
        name, limit = names[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), names, (*path, f"{name} <= {limit!r}D"))
        found |= _paths(node.rightChild(), names, (*path, f"{name} > {limit!r}D"))
    return found


def fit_rules(texts: DataFrame, text_col: str = "text", label_col: str = "label", trees: int = 16, depth: int = 3,
              penalty: float = 0.002) -> dict[str, float]:
    """Weights by rule, in SQL over the names in ``STATISTICS``; ``true`` is the
    intercept. Some ten thousand labelled texts are plenty for such simple rules."""
    known = texts.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    stats, name = with_statistics(known, "text")
    rows = materialize(stats.select("label", f"{name}.*"), "labelled")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = min(max(next(iter(counts), 0.5), 1e-3), 1 - 1e-3)
        return {"true": math.log(share / (1 - share))}
    names = list(STATISTICS)
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, minInstancesPerNode=5).fit(inputs)
    rules = sorted({" AND ".join(sorted(p)) for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return {"true": math.log(counts[1.0] / counts[0.0])}
    held = rows.select("label", *(F.expr(r).cast("double").alias(f"rule{i}") for i, r in enumerate(rules)))
    inputs = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(inputs)
    return {"true": model.intercept} | {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def score(rules: dict[str, float], statistics: str) -> Column:
    """The probability of label 1, over the struct column ``statistics``."""
    total = " + ".join(f"IF({rule}, {weight!r}D, 0D)" for rule, weight in rules.items())
    total = re.sub(r"\w+(?= (<=|>) )", lambda name: f"{statistics}.{name[0]}", total)
    return F.expr(f"1 / (1 + exp(-({total})))")
