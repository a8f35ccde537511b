"""Tool calls of chats: linked to their results, put in order, checked and serialised.

Calls and results are joined by conversation and identifier. A call may use results
of other calls; its step is one more than theirs. Calls are rows of their own all the
way, so that one very long conversation spreads over all tasks.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.session import checkpoint_root

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
ROWS_AT_ONCE = 1 << 14


def number(text: str) -> int | float:
    """A JSON number; ``1.0`` and ``1e2`` are whole numbers like ``1`` and ``100``."""
    value = float(text)
    return int(value) if value.is_integer() else value


def no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_json(text: str) -> object:
    """The value of a JSON text; ``ValueError`` or ``RecursionError`` if it is none or nested too deep."""
    return json.loads(text, parse_float=number, parse_constant=no_number)


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space; equal values give equal texts.

    Half a surrogate pair, which UTF-8 can't hold, stays escaped. Numbers too large
    for a double are a ``ValueError``.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub(r"[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


#: Keywords of a JSON schema that hold one schema, a list of them, or some by name; those with a plain value; those that check nothing.
ONE, LISTED, NAMED = {"items", "additionalProperties", "not"}, {"anyOf", "oneOf", "allOf"}, {"properties", "$defs", "definitions"}
PLAIN = {"type", "enum", "const", "required", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength",
         "maxLength", "pattern", "minItems", "maxItems", "uniqueItems", "minProperties", "maxProperties", "$ref"}
NOTES = {"title", "description", "default", "examples", "format", "deprecated", "readOnly", "writeOnly", "$schema", "$comment"}


def supported(schema: object) -> bool:
    """Whether :func:`fault` checks all that a schema asks for."""
    if isinstance(schema, bool):
        return True
    if not isinstance(schema, dict) or schema.keys() - ONE - LISTED - NAMED - PLAIN - NOTES:
        return False
    inner = [schema[k] for k in ONE & schema.keys()]
    inner += [x for k in LISTED & schema.keys() for x in schema[k]] + [x for k in NAMED & schema.keys() for x in schema[k].values()]
    return all(map(supported, inner)) and str(schema.get("$ref", "#"))[:1] == "#"


@lru_cache(1024)
def read_schema(text: str) -> dict | bool | None:
    """The schema, or nothing if it can't be read or asks for more than is checked."""
    try:
        schema = read_json(text)
        return schema if supported(schema) else None
    except (ValueError, TypeError, AttributeError, RecursionError):
        return None


def referred(root: dict, path: str) -> dict | bool:
    """The part of a schema that a reference such as ``#/$defs/place`` names."""
    for name in path.split("/")[1:]:
        name = name.replace("~1", "/").replace("~0", "~")
        root = root[int(name)] if isinstance(root, list) else root[name]
    return root


def outside(value: object, schema: dict) -> str | None:
    """The first limit on size or form that a value breaks."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        broken = {"minimum": lambda x: value < x, "maximum": lambda x: value > x, "exclusiveMinimum": lambda x: value <= x,
                  "exclusiveMaximum": lambda x: value >= x, "multipleOf": lambda x: Fraction(str(value)) % Fraction(str(x)) != 0}
    elif isinstance(value, str):
        broken = {"minLength": lambda x: len(value) < x, "maxLength": lambda x: len(value) > x, "pattern": lambda x: not re.search(x, value)}
    elif isinstance(value, list):
        broken = {"minItems": lambda x: len(value) < x, "maxItems": lambda x: len(value) > x,
                  "uniqueItems": lambda x: x and len(set(map(canonical, value))) < len(value)}
    elif isinstance(value, dict):
        broken = {"minProperties": lambda x: len(value) < x, "maxProperties": lambda x: len(value) > x}
    else:
        broken = {}
    return next((name for name, breaks in broken.items() if name in schema and breaks(schema[name])), None)


def fault(arguments: object, schema: dict | bool, root: dict | bool | None = None) -> str | None:
    """The first rule of a JSON schema that a value breaks; ``root`` is the whole schema, for references."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None if schema else "unknown"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(arguments, TYPES[k]) and not (isinstance(arguments, bool) and k in ("integer", "number")) for k in kinds):
        return "type"
    if "enum" in schema and canonical(arguments) not in map(canonical, schema["enum"]):
        return "enum"
    if "const" in schema and canonical(arguments) != canonical(schema["const"]):
        return "const"
    if found := outside(arguments, schema):
        return found
    if "$ref" in schema and (found := fault(arguments, referred(root, schema["$ref"]), root)):
        return found
    for part in schema.get("allOf", []):
        if found := fault(arguments, part, root):
            return found
    for name, fits in (("anyOf", lambda n: n > 0), ("oneOf", lambda n: n == 1)):
        if name in schema and not fits(sum(fault(arguments, part, root) is None for part in schema[name])):
            return name
    if "not" in schema and fault(arguments, schema["not"], root) is None:
        return "not"
    if isinstance(arguments, list) and "items" in schema:
        return next((f"{i}.{found}" for i, item in enumerate(arguments) if (found := fault(item, schema["items"], root))), None)
    if isinstance(arguments, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in arguments:
                return f"{name}.missing"
        for name in sorted(arguments):
            if found := fault(arguments[name], known.get(name, others), root):
                return f"{name}.{found}"
    return None


def broken_rule(arguments: object, text: str) -> str | None:
    """The first rule of a schema given as text that a value breaks, or ``schema`` if that can't be told."""
    schema = read_schema(text)
    try:
        return "schema" if schema is None else fault(arguments, schema)
    except (ArithmeticError, AttributeError, LookupError, RecursionError, TypeError, ValueError, re.error):
        return "schema"


def settled(needs: Iterable[tuple[str, str | None, int | None]]) -> dict[str, int]:
    """The step of every call whose needs lead to known steps, from rows ``(call, need, step of the need)``."""
    step, waits, users = {}, Counter(), defaultdict(list)
    for call, need, known in needs:
        step[call] = max(step.get(call, 0), 0 if known is None else known + 1)
        if need is not None and known is None:
            waits[call] += 1
            users[need].append(call)
    ready = [call for call in step if not waits[call]]
    for call in ready:  # grows on the way
        for user in users[call]:
            step[user] = max(step[user], step[call] + 1)
            waits[user] -= 1
            if not waits[user]:
                ready.append(user)
    return {call: step[call] for call in ready}


def steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)`` of the calls whose needs can be met; those in a circle are left out.

    Calls are dealt to tasks by ranges of conversation and turn, and each task orders
    its stretches at once. Only a conversation too long for one task takes more
    rounds, in which the steps found in one stretch reach the next.
    """
    key, kinds = ["conv_id", "call_id"], dict(calls.dtypes)
    turns = calls.groupBy(*key).agg(F.min("turn").alias("turn"))
    waiting = calls.select(*key, F.explode_outer("needs").alias("need")).distinct().join(turns, key)
    waiting = waiting.select(*key, "turn", "need", F.lit(None).cast("int").alias("known"))

    types = [*(to_arrow_type(calls.schema[c].dataType) for c in key), pa.int32()]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "call_id", "need", "known"))))
        found = ((conversation, call, step) for conversation, stretch in groupby(rows, key=lambda row: row[0])
                 for call, step in settled(row[1:] for row in stretch).items())
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*some), types)), [*key, "step"])

    done = None
    while True:
        dealt = waiting.repartitionByRange("conv_id", "turn", "call_id").sortWithinPartitions("conv_id")
        fresh = dealt.mapInArrow(order, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, step int").checkpoint()
        done = fresh if done is None else done.unionByName(fresh)
        met = fresh.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("met"))
        left = waiting.where("need IS NOT NULL").join(fresh, key, "left_anti").join(met, ["conv_id", "need"], "left")
        waiting = left.select(*key, "turn", "need", F.coalesce("known", "met").alias("known")).checkpoint()
        if waiting.where("known IS NOT NULL").isEmpty() or fresh.isEmpty():
            return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result that belongs to none: ``(conv_id, call_id, turn, step, problem, message)``.

    ``calls(conv_id, call_id, turn, name, arguments, needs)``, ``results(conv_id,
    call_id, content)`` and ``schemas(name, schema)`` hold JSON as text. ``message``
    is the canonical JSON of the call with its result. ``problem`` names the first
    fault: ``arguments`` (no JSON, nested too deep or with numbers beyond a double; the
    message then holds their text), ``tool`` (no such schema), ``order`` (needs a
    missing call or itself), ``result`` (none), ``schema`` (it can't be read or asks for
    more than is checked), or the argument and the rule it breaks. A call without an
    identifier has the problem ``identifier``. Equal calls and equal results count once;
    of several results the least text is taken, and the others are rows with the problem
    ``repeated``. A result without a call is a row with the problem ``call``.
    """
    checkpoint_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    named = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    every = calls.select(*key, "turn", "name", "arguments", "needs").distinct().checkpoint()
    calls, nameless = every.where(named), every.where(f"NOT ({named})")
    results = results.select(*key, "content").distinct().checkpoint()
    answered = results.where(named).groupBy(*key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = (calls.join(answered, key, "left").join(steps(calls), key, "left")
              .join(schemas.groupBy("name").agg(F.min("schema").alias("schema")), "name", "left"))
    # Rows without an identifier stay out of the joins, where they would all meet in one task.
    called = calls.select(*key).distinct().withColumn("called", F.lit(True))
    spare = results.where(named).join(called, key, "left").join(answered.withColumnRenamed("content", "taken"), key, "left")
    spare = spare.withColumn("given", F.when(F.isnull("called"), "call").when(~F.col("content").eqNullSafe(F.col("taken")), "repeated"))
    unlinked = [nameless.withColumn("given", F.lit("identifier")), spare.where("given IS NOT NULL").drop("called", "taken", "answered"),
                results.where(f"NOT ({named})").withColumn("given", F.lit("call"))]
    linked = linked.withColumn("given", F.lit(None).cast("string"))
    for rows in unlinked:
        linked = linked.unionByName(rows, allowMissingColumns=True)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, messages = [], []
            for row in batch.to_pylist():
                message = {"id": row["call_id"], "name": row["name"], "result": row["content"]}
                try:
                    arguments, problem = read_json(row["arguments"] or ""), None
                    text = canonical({**message, "arguments": arguments})
                except (ValueError, RecursionError):
                    arguments, problem = row["arguments"], "arguments"
                    text = canonical({**message, "arguments": arguments})
                problem = row["given"] or problem
                if row["schema"] is None:
                    problem = problem or "tool"
                problem = problem or broken_rule(arguments, row["schema"])
                problem = problem or ("order" if row["step"] is None else None if row["answered"] else "result")
                problems.append(problem)
                messages.append(text)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*key, "turn", "step")), pa.array(problems, pa.string()),
                                              pa.array(messages, pa.string())], [*key, "turn", "step", "problem", "message"])

    kinds = dict(calls.dtypes)
    return linked.mapInArrow(check, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, turn {kinds['turn']}, "
                                    "step int, problem string, message string")
