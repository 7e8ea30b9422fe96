"""References between tool calls, against a plain walk through the arguments. All calls are made up for the test."""

from __future__ import annotations

import json

from shopwindow.llm.tool_calls import linked_tool_calls

MESSAGES = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = [("t", "x", "integer", False), ("t", "y", "array", False), ("t", "z", "object", False), ("t", "s", "string", False)]

ARGUMENTS = {
    "a": {"x": "$5.00"},  # a price, not a call
    "b": {"y": ["$a", {"deep": "$c"}]},
    "c": {"s": 'say \\ "$b" \n', "z": {"$d": 1}},  # a call's name inside a text or as a field's name
    "d": {"x": "$b"},
    'e"\\': {"x": "$d", "s": "x" * 100_000 + '"' * 20_000},
    "f": {"z": {"to": '$e"\\'}},
    "g": {"x": "$h"},
    "h": {"y": ["$g"]},
    "i": {"s": "$h"},
    "j": {},
}


def plain_levels(arguments: dict[str, dict]) -> dict[str, int | None]:
    def texts(value):
        if isinstance(value, str):
            return [value]
        parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else []
        return [text for part in parts for text in texts(part)]

    needs = {name: {t[1:] for t in texts(given) if t[:1] == "$" and t[1:] in arguments} for name, given in arguments.items()}
    found: dict[str, int | None] = {}
    while ready := [n for n in needs if n not in found and needs[n] <= found.keys()]:
        found |= {n: max((found[m] + 1 for m in needs[n]), default=0) for n in ready}
    return {name: found.get(name) for name in arguments}


def test_references_at_any_depth(spark):
    calls = [{"id": name, "name": "t", "arguments": json.dumps(given)} for name, given in ARGUMENTS.items()]
    calls.append({"id": None, "name": "t", "arguments": '{"x": "$a", "s": "$a"}'})
    messages = spark.createDataFrame([(1, 0, "assistant", None, json.dumps(calls), None)], MESSAGES)
    tools = spark.createDataFrame(TOOLS, "name string, parameter string, type string, required boolean")
    rows = {r["call_id"]: r for r in linked_tool_calls(messages, tools).collect()}
    assert {name: rows[name]["level"] for name in ARGUMENTS} == plain_levels(ARGUMENTS)
    assert rows["f"]["level"] == 4 and rows["i"]["level"] is None
    assert {name: r["problems"] for name, r in rows.items() if r["problems"]} == {"a": ["type of x"]}


def test_items_and_allowed_values(spark):
    given = {
        "good": {"list": [1, "$other"], "order": "up"},
        "items": {"list": [1, "two"], "order": "$other"},
        "value": {"list": [], "order": "sideways"},
        "both": {"list": "no list", "order": 3},
        "other": {},
    }
    calls = [{"id": name, "name": "sort", "arguments": json.dumps(g)} for name, g in given.items()]
    messages = spark.createDataFrame([(1, 0, "assistant", None, json.dumps(calls), None)], MESSAGES)
    rules = [("sort", "list", "array", False, "integer", None), ("sort", "order", "string", False, None, ['"up"', '"down"'])]
    tools = spark.createDataFrame(rules, "name string, parameter string, type string, required boolean, items string, allowed array<string>")
    found = {r["call_id"]: r["problems"] for r in linked_tool_calls(messages, tools).collect()}
    assert found == {
        "good": [],
        "items": ["items of list"],
        "value": ["value of order"],
        "both": ["type of list", "type of order", "value of order"],
        "other": [],
    }


def test_no_calls(spark):
    tools = spark.createDataFrame([], "name string, parameter string, type string, required boolean")
    assert linked_tool_calls(spark.createDataFrame([], MESSAGES), tools).count() == 0
