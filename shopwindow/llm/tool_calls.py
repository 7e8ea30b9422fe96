"""Tool calls of conversations, linked to their results and checked against schemas.

DataFrame functions only: JSON is read and written as variants, whose objects
keep their fields in order of name, so equal arguments give equal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.stored import stored

CALLS = "array<struct<id: string, name: string, arguments: string>>"
#: An argument that stands for the result of another call: this mark and the call's identifier.
REFERENCE = "$"
#: The string literals of a JSON text, each with the colon that follows a field's name.
LITERALS = r'"(?:[^"\\]|\\.)*+":?'
#: Types of a schema and the names of the JSON values that they allow.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def call_rows(messages: DataFrame) -> DataFrame:
    """One row for each call: its number, conv_id, turn, ``position`` in its message, call_id, name and arguments."""
    calls = messages.select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("position", "call"))
    number = F.monotonically_increasing_id().alias("number")
    return calls.select(number, "conv_id", "turn", "position", F.col("call.id").alias("call_id"), "call.name", "call.arguments")


def references(calls: DataFrame) -> DataFrame:
    """The calls that each call's arguments refer to, at any depth: number, conv_id, call_id and ``need``.

    A text that starts with the mark but names no call of the conversation is no reference.
    """
    literals = F.regexp_extract_all(F.to_json(F.try_parse_json("arguments")), F.lit(LITERALS), F.lit(0))
    marked = F.filter(literals, lambda text: text.startswith(f'"{REFERENCE}') & ~text.endswith(":"))
    texts = F.from_json(F.concat(F.lit("["), F.array_join(marked, ","), F.lit("]")), "array<string>")
    named = calls.select("number", "conv_id", "call_id", F.explode(F.array_distinct(texts)).alias("text"))
    needs = named.select("number", "conv_id", "call_id", F.substring("text", len(REFERENCE) + 1, 2**31 - 1).alias("need"))
    return needs.join(calls.select("conv_id", F.col("call_id").alias("need")).distinct(), ["conv_id", "need"])


def levels(needs: DataFrame) -> DataFrame:
    """How many calls must come one after the other before each call that refers to others.

    Columns: conv_id, call_id and ``level`` (from 1); -1 for calls in or behind a
    circle. Each round settles the calls that wait for none, so there are as
    many rounds as the longest chain has calls.
    """
    key = ["conv_id", "call_id"]
    waiting = stored(needs.where("call_id is not null").select(*key, "need").distinct(), "waiting")
    settled, level = [], 1
    while not waiting.isEmpty():
        open_calls = waiting.select("conv_id", F.col("call_id").alias("need")).distinct()
        blocked = waiting.join(open_calls, ["conv_id", "need"], "left_semi").select(*key)
        ready = stored(waiting.select(*key).distinct().join(blocked, key, "left_anti").withColumn("level", F.lit(level)), "ready")
        if ready.isEmpty():
            settled.append(waiting.select(*key).distinct().withColumn("level", F.lit(-1)))
            break
        settled.append(ready)
        waiting, level = stored(waiting.join(ready, key, "left_anti"), "references"), level + 1
    return reduce(DataFrame.union, settled) if settled else waiting.select(*key, F.lit(1).alias("level"))


def problems(arguments: str, schema: str, needs: str):
    """What is wrong with JSON ``arguments`` under ``schema``.

    ``schema`` maps a parameter to its type pattern, ``required``, the type pattern of
    its ``items`` and its ``allowed`` values as JSON texts; what is null allows all.
    A reference to one of the calls ``needs`` stands for a result and fits everything.
    """
    given = F.map_entries(F.from_json(arguments, "map<string, variant>"))
    names, known = F.transform(given, lambda g: g["key"]), F.map_keys(schema)
    missing = F.filter(known, lambda p: F.col(schema)[p]["required"] & ~F.array_contains(names, p))
    unknown = F.filter(names, lambda n: ~F.array_contains(known, n))

    def is_reference(value):
        text = F.try_variant_get(value, "$", "string")
        return F.coalesce(F.exists(needs, lambda need: text == F.concat(F.lit(REFERENCE), need)), F.lit(False))

    def misfit(value, kind):
        return ~is_reference(value) & ~F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), kind, F.lit(")$")))

    def has_wrong_item(part):
        items = F.try_variant_get(part["value"], "$", "array<variant>")
        return F.exists(items, lambda item: misfit(item, F.col(schema)[part["key"]]["items"]))

    def not_allowed(part):
        return ~is_reference(part["value"]) & ~F.array_contains(F.col(schema)[part["key"]]["allowed"], F.to_json(part["value"]))

    wrong = F.filter(given, lambda part: F.array_contains(known, part["key"]) & misfit(part["value"], F.col(schema)[part["key"]]["type"]))
    found = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p)),
        F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)),
        F.transform(wrong, lambda g: F.concat(F.lit("type of "), g["key"])),
        F.transform(F.filter(given, has_wrong_item), lambda g: F.concat(F.lit("items of "), g["key"])),
        F.transform(F.filter(given, not_allowed), lambda g: F.concat(F.lit("value of "), g["key"])),
    )
    return (
        F.when(F.col(schema).isNull(), F.array(F.lit("unknown tool")))
        .when(F.try_parse_json(arguments).isNull() | given.isNull(), F.array(F.lit("not a JSON object")))
        .otherwise(F.array_sort(found))
    )


def linked_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result, in an order in which the calls can run.

    ``messages`` has conv_id, turn, role, text, ``tool_calls`` (a JSON array of
    id, name and arguments, itself JSON text) and ``tool_call_id`` (of a message
    in role ``tool``). ``tools`` has name, parameter, type and required, and can have
    ``items`` (the type of a list's items) and ``allowed`` (a list of JSON texts).

    Columns: conv_id, ``level`` (0 for calls that refer to no other, null in
    circles), turn, position, call_id, name, ``result``, ``n_results``, ``problems``
    and ``canonical``, the call and its result as one JSON text with sorted keys.
    The rows are sorted by the first four. A call's earliest result counts; a call
    without identifier or result has a null ``result``. Calls that share an identifier
    share its result, its references and its level. Results that no call asked
    for, and unreadable ``tool_calls``, give no row.
    """
    calls = stored(call_rows(messages), "calls")
    links = stored(references(calls), "references")
    needs = links.groupBy("number").agg(F.collect_set("need").alias("needs"))
    answers = messages.where("role = 'tool' and tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
    results = answers.agg(F.min(F.struct("turn", "text")).getField("text").alias("result"), F.count("*").alias("n_results"))
    for column, kind in (("items", "string"), ("allowed", "array<string>")):
        if column not in tools.columns:
            tools = tools.withColumn(column, F.lit(None).cast(kind))
    rules = ["type", "required", "items", "allowed"]
    schemas = (
        tools.where("name is not null and parameter is not null")
        .replace(TYPES, subset=["type", "items"])
        .groupBy("name", "parameter")
        .agg(F.max("type").alias("type"), F.coalesce(F.max("required"), F.lit(False)).alias("required"), F.max("items").alias("items"), F.max("allowed").alias("allowed"))
        .groupBy("name")
        .agg(F.map_from_entries(F.collect_list(F.struct("parameter", F.struct(*rules)))).alias("schema"))
    )
    key, named = ["conv_id", "call_id"], F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()
    linked = calls.where(named).join(results.hint("shuffle_hash"), key, "left").join(levels(links), key, "left")
    every = linked.unionByName(calls.where(~named), allowMissingColumns=True).join(needs, "number", "left").join(schemas, "name", "left")
    canonical = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return every.select(
        "conv_id",
        F.when(F.col("level").isNull(), 0).when(F.col("level") > 0, F.col("level")).alias("level"),
        "turn",
        "position",
        "call_id",
        "name",
        "result",
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        problems("arguments", "schema", "needs").alias("problems"),
        canonical.alias("canonical"),
    ).orderBy("conv_id", "level", "turn", "position")
