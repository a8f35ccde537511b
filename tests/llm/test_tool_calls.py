"""Links, order, checks and JSON of tool calls. All calls here are made up for the tests."""

import json
import random

from quarry.llm.tool_calls import broken_rule, link_tool_calls, steps

SCHEMA = json.dumps({"type": "object", "required": ["n"], "additionalProperties": False,
                     "properties": {"n": {"type": "integer"}, "unit": {"enum": ["km", "m"]}, "list": {"type": "array", "items": {"type": "string"}}}})


def test_links_order_and_faults(spark):
    calls = [
        (1, "a", 1, "f", '{"unit": "km", "n": 2}', []), (1, "a", 1, "f", '{"unit": "km", "n": 2}', []), (1, "b", 2, "f", '{"n": 1}', ["a"]),
        (1, "c", 2, "f", '{"n": 1, "list": ["é"]}', ["a", "b"]), (1, "d", 3, "f", '{"n": true}', None), (1, "e", 3, "f", '{"unit": "km"}', []),
        (1, "g", 3, "f", '{"n": 1, "list": ["x", 3]}', []), (1, "h", 3, "f", '{"n": 1, "x": 3}', []), (1, "i", 3, "f", "{n", []), (1, "j", 3, "f", None, []),
        (1, "k", 3, "none", "{}", []), (2, "a", 1, "f", '{"n": 1}', ["b"]), (2, "b", 1, "f", '{"n": 1}', ["a"]), (2, "c", 1, "f", '{"n": 1}', ["gone"]),
        (2, "d", 1, "f", '{"n": 1}', []), (2, "e", 1, None, '{"n": 1}', []), (None, "z", 1, "f", "{}", []), (2, "u", 4, "f", '{"n": 1, "unit": "mile"}', [])]
    results = [(1, x, f"r{x}") for x in "abc"] + [(1, "a", "s"), (2, "a", "r"), (2, "orphan", "r"), (None, "d", "r")]
    schemas = spark.createDataFrame([("f", SCHEMA)], "name string, schema string")
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame(results, "conv_id long, call_id string, content string")
    rows = link_tool_calls(calls, results, schemas).collect()
    unlinked = [r for r in rows if r.problem in ("call", "repeated", "identifier")]
    assert sorted((r.problem, str(r.conv_id), r.call_id, json.loads(r.message)["result"]) for r in unlinked) == [
        ("call", "2", "orphan", "r"), ("call", "None", "d", "r"), ("identifier", "None", "z", None), ("repeated", "1", "a", "s")]
    rows = [r for r in rows if r not in unlinked]
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == len(got) == 16
    assert {k: r.problem for k, r in got.items()} == {
        (1, "a"): None, (1, "b"): None, (1, "c"): None, (1, "d"): "n.type", (1, "e"): "n.missing", (1, "g"): "list.1.type", (1, "h"): "x.unknown",
        (1, "i"): "arguments", (1, "j"): "arguments", (1, "k"): "tool", (2, "a"): "order", (2, "b"): "order", (2, "c"): "order", (2, "d"): "result",
        (2, "e"): "tool", (2, "u"): "unit.enum"}
    assert [got[1, x].step for x in "abcd"] == [0, 1, 2, 0]
    assert got[1, "a"].message == '{"arguments":{"n":2,"unit":"km"},"id":"a","name":"f","result":"ra"}'
    assert {r.problem for r in link_tool_calls(calls.limit(0), results, schemas).collect()} == {"call"}
    assert link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_schema_keywords():
    cases = [({"minimum": 3}, 2, "minimum"), ({"multipleOf": 0.1}, 0.3, None), ({"pattern": "^a"}, "ba", "pattern"), ({"minLength": 2}, "a", "minLength"),
             ({"const": 1}, 2, "const"), ({"anyOf": [{"type": "string"}, {"minimum": 3}]}, 1, "anyOf"), ({"oneOf": [{"minimum": 1}, {"minimum": 2}]}, 3, "oneOf"),
             ({"$defs": {"n": {"maximum": 1}}, "items": {"$ref": "#/$defs/n"}}, [1, 2], "1.maximum"), ({"additionalProperties": {"type": "string"}}, {"x": 1}, "x.type"),
             ({"uniqueItems": True}, [1, 1], "uniqueItems"), ({"not": {"type": "null"}}, None, "not"), ({"contains": {}}, [], "schema"), ({"$ref": "#"}, 1, "schema")]
    assert [broken_rule(value, json.dumps(schema)) for schema, value, _ in cases] == [want for _, _, want in cases]
    assert broken_rule(1, "{") == "schema"


def test_any_json_text_gives_a_row_with_valid_json(spark):
    texts = {"half": r'{"n": 1, "unit": "\ud800"}', "deep": "[" * 100_000, "nested": '{"n":' * 400 + "1" + "}" * 400, "nan": '{"n": NaN}', "huge": '{"n": 1e999}',
             "whole": '{"n": 1.0}', "part": '{"n": 1.5}', "text": '"\\u00e9"'}
    calls = spark.createDataFrame([(1, i, 1, "f", text, []) for i, text in texts.items()],
                                  "conv_id long, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, i, "r") for i in texts], "conv_id long, call_id string, content string")
    rows = {r.call_id: r for r in link_tool_calls(calls, results, spark.createDataFrame([("f", SCHEMA)], "name string, schema string")).collect()}
    assert {i: r.problem for i, r in rows.items()} == {
        "half": "unit.enum", "deep": "arguments", "nested": "n.type", "nan": "arguments", "huge": "arguments", "whole": None, "part": "n.type", "text": "type"}
    read = {i: json.loads(r.message)["arguments"] for i, r in rows.items()}
    assert read["half"]["unit"] == "\ud800" and read["nan"] == texts["nan"] and read["deep"] == texts["deep"]
    assert '"n":1}' in rows["whole"].message


def test_steps_equal_repeated_relaxation(spark):
    rng = random.Random(3)
    calls = [(0, f"c{i}", i, [f"c{i - 1}"] if i else []) for i in range(1000)]
    calls += [(c, f"c{i}", rng.randrange(9), [f"c{rng.randrange(34 if rng.random() < 0.02 else max(i, 1))}" for _ in range(rng.randrange(3))])
              for c in range(1, 40) for i in range(30)]
    want = {}
    for _ in range(1001):
        fresh = {(c, i): max((want[c, n] + 1 for n in needs), default=0) for c, i, _, needs in calls
                 if (c, i) not in want and all((c, n) in want for n in needs)}
        if not fresh:
            break
        want |= fresh
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, turn int, needs array<string>")
    assert {(r.conv_id, r.call_id): r.step for r in steps(frame).collect()} == want
