"""Tool calls of conversations, joined to their results and written as canonical JSON.

Calls and results are joined by conversation and call id. An argument
``{"$result": "id"}`` stands for the result of another call of the conversation; calls
are ordered so that each comes after those it needs. Arguments are checked against the schema of
their tool. Each call becomes one JSON object with sorted keys and no white space.

Of repeated calls or results of one id the earliest are joined, and references mean
that call. What is missing or wrong is named in ``problems``, and the row stays: later
calls and results of a used id, those without an id, calls without a result, results
without a call, unknown tools, arguments that aren't a JSON object or break the schema,
references to unknown calls and calls that need each other in a circle. Arguments that
aren't JSON, have numbers without a JSON form or nest too deeply are kept as text.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from inventa.session import materialize, ship_package

_KEY = ["conv_id", "call_id"]
_HAS_KEY = "conv_id IS NOT NULL AND call_id IS NOT NULL"
_REFERENCE = "$result"
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "number": (int, float), "integer": int, "null": type(None)}


def _number(text: str) -> float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} has no JSON form")
    return value


def parse_arguments(text: str | None):
    """The value of a JSON text, or the text itself if it has none."""
    try:
        return json.loads(text or "", parse_constant=_number, parse_float=_number)
    except (ValueError, RecursionError):
        return text


def references(value) -> set[str]:
    """The ids of the calls whose results a value stands for."""
    found, open_ = set(), [value]
    while open_:
        value = open_.pop()
        if _is_reference(value):
            found.add(value[_REFERENCE])
        elif isinstance(value, (dict, list)):
            open_ += value.values() if isinstance(value, dict) else value
    return found


def _is_reference(value) -> bool:
    return isinstance(value, dict) and value.keys() == {_REFERENCE} and isinstance(value[_REFERENCE], str)


def schema_problems(value, schema: dict, at: str = "") -> list[str]:
    """Where a value breaks a JSON schema (type, enum, required, properties,
    additionalProperties, items, minimum, maximum). References fit any type."""
    if _is_reference(value):
        return []
    where, kind = at or "arguments", schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("number", "integer")):
        return [f"{where} is not of type {kind}"]
    found = [f"{where} is not one of the values allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{where} lacks {k}" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                found += schema_problems(value[k], known[k], f"{at}.{k}".lstrip("."))
            elif schema.get("additionalProperties") is False:
                found.append(f"{where} has unknown {k}")
    elif isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in schema_problems(v, schema["items"], f"{at}[{i}]")]
    elif isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{where} is out of range")
    return found


def canonical_json(value) -> str:
    """Halves of surrogate pairs have no UTF-8 form and stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


@F.pandas_udf(ArrayType(StringType()))
def _named_calls(arguments: pd.Series) -> pd.Series:
    valid = lambda i: i.encode("utf-8", "replace").decode()
    return arguments.map(lambda text: sorted({valid(i) for i in references(parse_arguments(text))}))


def _steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """The ``step`` of each call: 0 if it needs no other, else one more than the
    latest it needs. Calls in a circle, or that need one, get none."""
    waiting = materialize(needs, "needs")
    done = ready = materialize(calls.join(waiting, _KEY, "left_anti").select(*_KEY, F.lit(0).alias("step")), "steps")
    step = 0
    while not waiting.isEmpty() and not ready.isEmpty():
        step += 1
        met = ready.select("conv_id", F.col("call_id").alias("needed"))
        left = materialize(waiting.join(met, ["conv_id", "needed"], "left_anti").select(*_KEY, "needed"), "needs")
        ready = materialize(waiting.select(*_KEY).distinct().join(left, _KEY, "left_anti").withColumn("step", F.lit(step)), "steps")
        waiting, done = left, done.union(ready)
    return done


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with an id, with ``nth``: 1 for the earliest of each id."""
    return rows.where(_HAS_KEY).withColumn("nth", F.row_number().over(Window.partitionBy(*_KEY).orderBy(*order)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text) and
    ``results`` has ``conv_id, call_id, turn, content``. Returns one row for each call
    with its result, and one for each call or result that can't be joined:
    ``conv_id, call_id, turn, step, problems`` and ``message``, the canonical JSON.
    Ordered by ``step``, then ``turn``, every call follows those it needs. Nothing can
    refer to later calls of a used id or calls without one; they get no step, and
    their own references aren't looked up."""
    ship_package(calls.sparkSession)
    numbered = materialize(_numbered(calls.select(*_KEY, "turn", "name", "arguments"), "turn", "name", "arguments"), "calls")
    first = numbered.where("nth = 1").drop("nth")
    named = first.select(*_KEY, F.explode(_named_calls("arguments")).alias("needed"))
    ids = first.select("conv_id", F.col("call_id").alias("needed"))
    steps = _steps(first, named.join(ids, ["conv_id", "needed"], "left_semi").select(*_KEY, "needed"))
    unknown = named.join(ids, ["conv_id", "needed"], "left_anti").groupBy(*_KEY).agg(F.sort_array(F.collect_set("needed")).alias("unknown"))
    linked = first.join(steps, _KEY, "left").join(unknown, _KEY, "left").withColumn("called", F.lit(True)).alias("c")
    answers = _numbered(results, "turn", "content").alias("r")
    # Later results of an id meet no call, so the full join keeps them as rows of their own.
    rows = linked.join(answers, F.expr("c.conv_id = r.conv_id AND c.call_id = r.call_id AND r.nth = 1"), "full").select(
        *(F.coalesce(f"c.{n}", f"r.{n}").alias(n) for n in (*_KEY, "turn")), "step", F.coalesce("called", F.lit(False)).alias("called"),
        "name", "arguments", "unknown", F.col("r.nth").isNotNull().alias("answered"), "content", F.coalesce("called", F.col("r.nth") == 1).alias("earliest"))
    for alone, called in ((numbered.where("nth > 1"), True), (calls.where(f"NOT ({_HAS_KEY})"), True), (results.where(f"NOT ({_HAS_KEY})"), False)):
        rows = rows.unionByName(alone.select(*(n for n in alone.columns if n in rows.columns), F.lit(called).alias("called"),
                                             F.lit(not called).alias("answered"), F.lit(False).alias("earliest")), allowMissingColumns=True)

    def write(batches):
        for b in batches:
            problems, messages = [], []
            for r in b.to_pylist():
                found, arguments = [], None
                keyless = [f"no {n}" for n in _KEY if r[n] is None]
                found += keyless or ["id used before"] * (not r["earliest"])
                if not r["called"]:
                    found += ["result without a call"] * (not found)
                else:
                    arguments = parse_arguments(r["arguments"])
                    if not isinstance(arguments, dict):
                        found.append("arguments are not a JSON object")
                    elif r["name"] not in schemas:
                        found.append("unknown tool")
                    else:
                        found += schema_problems(arguments, schemas[r["name"]])
                    found += [f"unknown call {u}" for u in r["unknown"] or []]
                    found += ["needs itself"] * (r["earliest"] and r["step"] is None) + ["no result"] * (not r["answered"])
                problems.append(found)
                message = {"arguments": arguments, "id": r["call_id"], "name": r["name"], "result": r["content"]}
                try:
                    messages.append(canonical_json(message))
                except RecursionError:  # writing ends at less depth than reading
                    messages.append(canonical_json(message | {"arguments": r["arguments"]}))
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in ("conv_id", "call_id", "turn", "step")),
                                              pa.array(problems, pa.list_(pa.string())), pa.array(messages, pa.string())],
                                             ["conv_id", "call_id", "turn", "step", "problems", "message"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(write, ", ".join(f"{n} {kinds[n]}" for n in (*_KEY, "turn", "step")) + ", problems array<string>, message string")
