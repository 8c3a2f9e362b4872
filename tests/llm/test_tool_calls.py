"""Tool calls in order with their results. The conversations are made up for this test."""

import json

from inventa.llm.tool_calls import link_tool_calls, schema_problems

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer", "maximum": 9}, "b": {"type": "array", "items": {"type": "number"}}}}}


def test_schema():
    assert schema_problems({"a": 3, "b": [1, 2.5]}, SCHEMAS["add"]) == []
    assert schema_problems({"a": {"$result": "other"}}, SCHEMAS["add"]) == []
    assert schema_problems({"b": ["x"]}, SCHEMAS["add"]) == ["arguments lacks a", "b[0] is not of type number"]
    assert schema_problems({"a": True}, SCHEMAS["add"]) == ["a is not of type integer"]
    assert schema_problems({"a": 10}, SCHEMAS["add"]) == ["a is out of range"]


def test_links_orders_and_names_problems(spark):
    calls = [(1, "c", 1, "add", '{"a": {"$result": "b"}}'), (1, "b", 2, "add", '{"b": [{"$result": "a"}], "a": 1}'), (1, "a", 3, "add", '{ "a" : 2 }'),
             (1, "a", 9, "add", '{"a": 99}'), (1, "x", 4, "add", '{"a": {"$result": "y"}}'), (1, "y", 5, "add", '{"a": {"$result": "x"}}'),
             (2, "a", 1, "sub", "{}"), (2, "b", 1, None, None), (2, "m", 1, "add", '{"a": {"$result": "gone"}}'), (2, None, 1, "add", "{}")]
    results = [(1, i, 6, f"é {i}") for i in "abcxy"] + [(1, "a", 7, "later"), (2, "a", 2, None), (2, "z", 2, "alone"), (2, "m", 3, "")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), SCHEMAS).collect()
    apart = [r for r in rows if {"id used before", "no call_id"} & set(r.problems)]
    assert sorted((r.conv_id, r.call_id or "", r.turn) for r in apart) == [(1, "a", 7), (1, "a", 9), (2, "", 1)]
    got = {(r.conv_id, r.call_id): r for r in rows if r not in apart}
    assert len(got) + len(apart) == len(rows)
    assert [got[1, i].step for i in "abcxy"] == [0, 1, 2, None, None]
    assert {k: r.problems for k, r in got.items() if r.problems} == {
        (1, "x"): ["needs itself"], (1, "y"): ["needs itself"], (2, "a"): ["unknown tool"],
        (2, "b"): ["arguments are not a JSON object", "no result"], (2, "m"): ["unknown call gone"], (2, "z"): ["result without a call"]}
    assert got[1, "a"].message == '{"arguments":{"a":2},"id":"a","name":"add","result":"é a"}'
    assert all(json.loads(r.message)["id"] == r.call_id for r in got.values())


def test_quoted_words_are_no_references(spark):
    schemas = {"ask": {"type": "object", "properties": {"q": {"type": "string", "enum": ["$5 more"]}}}}
    texts = ['{"q": "what is \\"$HOME\\"?"}', '{"q": "$5 more"}', '{"q": {"$result": "\\ud800"}}', '{"q": "\\ud800 \\ud83d\\ude00"}', '{"q": NaN}', '{"q": 1e999}',
             "[" * 100_000, '{"a":' + "[" * 20_000 + "]" * 20_000 + "}"]
    calls = spark.createDataFrame([(1, str(i), i, "ask", t) for i, t in enumerate(texts)], "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, str(i), i, "") for i in range(len(texts))], "conv_id long, call_id string, turn long, content string")
    got = {r.turn: r for r in link_tool_calls(calls, results, schemas).collect()}
    not_allowed, no_object = ["q is not one of the values allowed"], ["arguments are not a JSON object"]
    assert [got[i].problems for i in range(7)] == [not_allowed, [], ["unknown call ?"], not_allowed, no_object, no_object, no_object]
    strict = lambda text: json.loads(text, parse_constant=lambda name: 1 / 0)
    assert [strict(got[i].message)["arguments"] for i in (3, 4)] == [{"q": "\ud800 \U0001f600"}, texts[4]]
    assert all(strict(got[i].message)["id"] == str(i) for i in range(7)) and got[7].message


def test_keeps_used_and_missing_ids(spark):
    calls = [(1, "a", 1, "add", '{"a": 1}'), (1, "a", 3, "add", '{"a": 2}'), (1, "a", 3, "add", '{"a": 2}'),
             (1, None, 5, "add", '{"a": 3}'), (None, "a", 6, "add", '{"a": 4}')]
    results = [(1, "a", 2, "one"), (1, "a", 4, "two"), (1, None, 7, "three"), (1, "b", 8, "four"), (1, "b", 9, "five")]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string"),
                          spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), SCHEMAS).collect()
    assert sorted((r.turn, r.problems, (json.loads(r.message)["arguments"] or {}).get("a"), json.loads(r.message)["result"]) for r in got) == [
        (1, [], 1, "one"), (3, ["id used before", "no result"], 2, None), (3, ["id used before", "no result"], 2, None),
        (4, ["id used before"], None, "two"), (5, ["no call_id", "no result"], 3, None), (6, ["no conv_id", "no result"], 4, None),
        (7, ["no call_id"], None, "three"), (8, ["result without a call"], None, "four"), (9, ["id used before"], None, "five")]
