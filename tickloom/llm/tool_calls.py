"""Chat formatting: link tool calls with their results, check arguments, write canonical JSON.

All steps are DataFrame expressions, and no conversation is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names of tool schemas, and how a parsed JSON value of that type is described.
TYPES = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "boolean": "^BOOLEAN$",
         "array": "^ARRAY<", "object": "^OBJECT<"}

Schema = dict[str, dict[str, tuple[str, bool]]]


def _problems(name: Column, arguments: Column, schemas: Schema) -> Column:
    """What is wrong with a call's arguments (text), as a sorted array."""
    values = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    kinds = F.transform_values(values, lambda _, value: F.schema_of_variant(value))
    checks = F.when(values.isNull(), F.array(F.lit("arguments are not a JSON object")))
    for tool, parameters in schemas.items():
        found = [F.when(~F.map_contains_key(kinds, p), F.lit(f"{p} is missing")) for p, (_, needed) in parameters.items() if needed]
        found += [F.when(~F.rlike(F.try_element_at(kinds, F.lit(p)), F.lit(TYPES[kind])), F.lit(f"{p} is not of type {kind}"))
                  for p, (kind, _) in parameters.items()]
        unknown = F.array_except(F.map_keys(kinds), F.array(*[F.lit(p) for p in parameters]).cast("array<string>"))
        all_found = F.concat(F.array_compact(F.array(*found)) if found else F.array().cast("array<string>"),
                             F.transform(unknown, lambda p: F.concat(p, F.lit(" is not a parameter"))))
        checks = checks.when(name == tool, F.array_sort(all_found))
    return checks.otherwise(F.array(F.lit("unknown tool")))


def link_tool_calls(messages: DataFrame, schemas: Schema) -> DataFrame:
    """One row per message: conv_id, turn, role, ``position``, ``problems`` and ``message``.

    ``messages`` has conv_id, turn, role, text, ``calls`` (array of id, name, arguments as JSON
    text) and, for results, ``call_id``.  ``schemas`` maps each tool to its parameters: type and
    whether it is required.  Sorting a conversation by ``position`` puts every result behind its
    call, in the order of the calls, wherever the log had it.  ``message`` is JSON with sorted
    keys, without blanks or null fields; arguments that cannot be parsed stay text.

    Problems are told, never dropped: a result without a call stays at its own turn, a call that
    nothing answers is named, and where an id is called twice the first call takes the results.
    Rows with a null conv_id or call_id are linked with nothing; repeated rows stay repeated.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "calls", "call_id")
    calls = rows.select("conv_id", "turn", F.posexplode("calls").alias("number", "call"))
    first = calls.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(F.min(F.struct("turn", "number")).alias("at"))
    answered = rows.where("call_id is not null").select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    open_calls = (first.join(answered, ["conv_id", "call_id"], "left").where("answered is null and call_id is not null")
                  .groupBy("conv_id", F.col("at.turn").alias("turn")).agg(F.array_sort(F.collect_set("call_id")).alias("unanswered")))
    linked = rows.join(first, ["conv_id", "call_id"], "left").join(open_calls, ["conv_id", "turn"], "left")
    own = F.array(F.col("turn").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    behind = F.array(F.col("at.turn").cast("long"), F.col("at.number").cast("long") + 1, F.col("turn").cast("long"))
    wrong = F.flatten(F.transform("calls", lambda c: F.transform(
        _problems(c["name"], c["arguments"], schemas), lambda p: F.concat(F.coalesce(c["id"], F.lit("?")), F.lit(": "), p))))
    none = F.array().cast("array<string>")
    problems = F.concat(F.coalesce(wrong, none),
                        F.coalesce(F.transform("unanswered", lambda c: F.concat(c, F.lit(": no result"))), none),
                        F.when(F.col("call_id").isNotNull() & F.col("at").isNull(), F.array(F.concat("call_id", F.lit(": no such call")))).otherwise(none))
    formatted = F.transform("calls", lambda c: F.struct(
        F.coalesce(F.try_parse_json(c["arguments"]), c["arguments"].cast("variant")).alias("arguments"),
        c["id"].alias("id"), c["name"].alias("name")))
    message = F.to_json(F.struct(F.col("text").alias("content"), "role", F.col("call_id").alias("tool_call_id"), formatted.alias("tool_calls")))
    return linked.select("conv_id", "turn", "role", F.when(F.col("at").isNull(), own).otherwise(behind).alias("position"),
                         problems.alias("problems"), message.alias("message"))
