"""Chat transcripts with tool calls as ordered, validated, canonical JSON messages.

Calls and results meet by a hash join on their identifier. Calls are put in topological order, so
a call follows those whose results it uses, their arguments are checked against the schema of the
tool, and every message is written as JSON with sorted keys and no spare white space. The output
has one row per message, so the length of a conversation never matters to a task.

An argument that uses another call's result names it as the string ``"@<call_id>"``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import store

CALL = ["conv_id", "call_id"]
#: JSON schema types and the variant types they accept.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL.*)", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


#: A string value that names a call; keys and quotes inside strings do not count.
REFERENCE = r'(?<!\\)"@([^"\\]+)"(?!\s*:)'


def call_levels(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 without references, else one above the highest referenced.

    Each round strikes out the references to the calls settled last; a call without any left is settled
    next. Calls that refer to themselves over any detour, or to a call that does not exist, are absent
    from the result.
    """
    open_uses = store(spark, calls.select(*CALL, F.explode(F.regexp_extract_all(
        "arguments", F.lit(REFERENCE), F.lit(1))).alias("used")).distinct(), "call-references")
    waiting = open_uses.select(*CALL).distinct()
    last = store(spark, calls.select(*CALL).distinct().join(waiting, CALL, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    settled = last
    for level in count(1):
        done = last.select("conv_id", F.col("call_id").alias("used"))
        open_uses = store(spark, open_uses.join(done, ["conv_id", "used"], "left_anti"), "call-references")
        still = open_uses.select(*CALL).distinct()
        last = store(spark, waiting.join(still, CALL, "left_anti").withColumn("level", F.lit(level)), "call-levels")
        if last.isEmpty():
            return settled
        settled, waiting = settled.unionByName(last), still


def _argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments`` (a map of variants), in the order of the parameters."""
    def judge(p: Column) -> Column:
        kind = F.schema_of_variant(arguments[p["name"]])
        fits = F.lit(False)
        for name, accepted in TYPES.items():
            fits = fits | ((p["type"] == name) & kind.rlike(f"^{accepted}$"))
        there = F.array_contains(F.map_keys(arguments), p["name"])
        return (F.when(~there & p["required"], F.concat(F.lit("missing "), p["name"]))
                .when(there & ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type of "), p["name"])))

    names = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_sort(F.array_except(F.map_keys(arguments), names)), lambda n: F.concat(F.lit("unknown "), n))
    return F.concat(F.filter(F.transform(parameters, judge), lambda x: x.isNotNull()), extra)


def _json(**fields: Column) -> Column:
    return F.to_json(F.struct(*(fields[k].alias(k) for k in sorted(fields))))


def format_chats(spark: SparkSession, turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``step``, ``call_id``, ``message`` and ``problems``.

    ``turns`` has conv_id, turn, role and text; ``calls`` conv_id, turn, call_id, name and arguments
    (JSON); ``results`` conv_id, call_id and content; ``tools`` name and parameters (an array of name,
    type and required). Sorting by turn, step and call_id gives the conversation in order: the turn's
    text first, then each call followed by its result, calls that use results after those they use.

    ``problems`` names what is wrong with a call or result: unknown tools, invalid arguments, missing
    results or calls, references that cannot be resolved. No message is dropped: null fields are left
    out of the JSON, repeated rows are repeated, and calls with unresolved references have a null
    step. Arguments that are not a JSON object are written as the string they are. Further columns of
    the inputs are not read, whatever their names; empty tables add no messages.
    """
    turns, results = turns.select("conv_id", "turn", "role", "text"), results.select(*CALL, "content")
    calls = calls.select(*CALL, "turn", "name", "arguments")
    plain = turns.select("conv_id", "turn", F.lit(0).alias("step"), F.lit(None).cast("string").alias("call_id"), _json(
        content=F.col("text"), role=F.col("role")).alias("message"), F.array().cast("array<string>").alias("problems"))

    levels = store(spark, call_levels(spark, calls), "call-levels")
    answered = results.select(*CALL).distinct().withColumn("answered", F.lit(True))
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    judged = (calls.join(levels, CALL, "left").join(answered, CALL, "left").join(known, "name", "left")
              .withColumn("parsed", F.when(is_object, parsed)))
    problem = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    found = F.concat(
        problem(F.col("parameters").isNull(), "unknown tool"),
        problem(F.col("parsed").isNull(), "arguments are not an object"),
        F.coalesce(_argument_problems(F.col("parsed").cast("map<string,variant>"), F.col("parameters")),
                   F.array().cast("array<string>")),
        problem(F.col("level").isNull(), "unresolved reference"), problem(F.col("answered").isNull(), "no result"))
    call = lambda arguments: _json(arguments=arguments, id=F.col("call_id"), name=F.col("name"), role=F.lit("assistant"))
    asked = judged.select("conv_id", "turn", (F.col("level") * 2 + 1).alias("step"), "call_id", F.when(
        F.col("parsed").isNotNull(), call(F.col("parsed"))).otherwise(call(F.col("arguments"))).alias("message"),
        found.alias("problems"))

    made = calls.groupBy(*CALL).agg(F.min("turn").alias("turn")).join(levels, CALL, "left").withColumn("made", F.lit(True))
    told = results.join(made, CALL, "left").select("conv_id", "turn", (F.col("level") * 2 + 2).alias("step"), "call_id", _json(
        content=F.col("content"), role=F.lit("tool"), tool_call_id=F.col("call_id")).alias("message"),
        problem(F.col("made").isNull(), "no call").alias("problems"))
    return plain.unionByName(asked).unionByName(told)
