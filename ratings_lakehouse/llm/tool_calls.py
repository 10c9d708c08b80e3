"""Link the tool calls of conversations to their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call id. A call whose
arguments name another call's result, as a string of "$" and its id, comes
after that call; calls are put in order level by level. Arguments are checked
against the tools' parameters. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored

#: Spark's names for the types of JSON values, by the name a parameter gives.
JSON_TYPES = {
    "string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "FLOAT", "DECIMAL"], "boolean": ["BOOLEAN"],
    "array": ["ARRAY"], "object": ["OBJECT"], "null": ["VOID"],
}


def _levels(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls that need others: one more than the highest level needed, null in a cycle."""
    ids = calls.select("conv_id", "call_id").distinct()
    named = calls.select("conv_id", "call_id", F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), F.lit(1))).alias("needs")).distinct()
    needs = stored(spark, named.join(ids.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"]), "call-needs")
    found, level = ids.limit(0).withColumn("level", F.lit(0)), 1
    while not needs.isEmpty():
        waiting = needs.select("conv_id", F.col("call_id").alias("needs")).distinct()
        blocked = needs.join(waiting, ["conv_id", "needs"], "left_semi").select("conv_id", "call_id").distinct()
        ready = stored(spark, needs.select("conv_id", "call_id").distinct().join(blocked, ["conv_id", "call_id"], "left_anti"), "ready-calls")
        if ready.isEmpty():
            return found.unionByName(needs.select("conv_id", "call_id").distinct().withColumn("level", F.lit(None).cast("int")))
        found = found.unionByName(ready.withColumn("level", F.lit(level)))
        needs, level = stored(spark, needs.join(ready, ["conv_id", "call_id"], "left_anti"), "call-needs"), level + 1
    return found


def _problems(parsed: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments, given a map of parameter names to (type, required)."""
    given = parsed.cast("map<string,variant>")
    names, known = F.map_keys(given), F.map_keys(parameters)
    label = lambda what, items: F.transform(items, lambda name: F.concat(F.lit(what), name))
    types = F.create_map(*(c for name, own in JSON_TYPES.items() for c in (F.lit(name), F.array(*map(F.lit, own)))))
    fits = lambda name: F.array_contains(types[parameters[name]["type"]], F.regexp_extract(F.schema_of_variant(given[name]), "^[A-Z]+", 0))
    missing = F.filter(known, lambda name: parameters[name]["required"] & ~F.array_contains(names, name))
    wrong = F.filter(F.array_intersect(names, known), lambda name: ~F.coalesce(fits(name), F.lit(True)))
    return F.array_sort(F.concat(label("missing ", missing), label("unknown ", F.array_except(names, known)), label("type of ", wrong)))


def link_tool_calls(spark: SparkSession, messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, and one per result that belongs to none.

    messages has conv_id, turn, role, text, tool_calls (array of id, name,
    arguments as JSON text) and tool_call_id, which a message of role "tool"
    answers. tools has name, parameter, type (a JSON type) and required. Other
    columns are ignored.

    Returns conv_id, level (0 for a call that needs no other), turn, position
    (of the call in its message), call_id, name, result_turn, problems (sorted;
    empty if all is well), valid, and record, the call with its result as
    canonical JSON: keys sorted, no white space. Sorting a conversation by
    level, turn and position puts every call after those it needs.

    The earliest result after a call answers it. Of calls that share an id in a
    conversation the first is answered and the others are marked as repeated.
    Arguments that are no JSON object are kept as text. Calls without a
    conversation count as one conversation, in which none needs another. A call
    without an id is never answered.
    """
    order = F.struct("turn", "position")
    calls = stored(
        spark,
        messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "call"))
        .select("conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments")),
        "tool-calls",
    )
    results = messages.where("role = 'tool'").select(F.col("conv_id").alias("rc"), F.col("tool_call_id").alias("ri"), F.col("turn").alias("rt"), F.col("text").alias("result"))
    firsts = calls.where("call_id is not null").groupBy(F.col("conv_id").alias("fc"), F.col("call_id").alias("fi")).agg(F.min(order).alias("first"))
    same = lambda c, i: F.col("conv_id").eqNullSafe(F.col(c)) & (F.col("call_id") == F.col(i))
    answers = results.join(firsts, F.col("rc").eqNullSafe(F.col("fc")) & (F.col("ri") == F.col("fi")), "left")
    in_time = F.coalesce(F.col("rt") > F.col("first.turn"), F.lit(False))
    answered = answers.where(in_time).groupBy("fc", "fi").agg(F.min("first").alias("first"), F.min(F.struct("rt", "result")).alias("answer"))
    orphans = answers.where(~in_time)

    parameters = tools.where("name is not null and parameter is not null").groupBy(F.col("name").alias("tool")).agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("parameters")
    )
    levels = _levels(spark, calls).select(F.col("conv_id").alias("lc"), F.col("call_id").alias("li"), "level", F.lit(True).alias("needs"))
    linked = (
        calls.join(firsts.withColumnRenamed("first", "earliest"), same("fc", "fi"), "left").drop("fc", "fi")
        .join(answered, same("fc", "fi") & (F.col("first") == order), "left")
        .join(levels, same("lc", "li"), "left").join(parameters, F.col("name") == F.col("tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    note = lambda when, what: F.when(when, F.array(F.lit(what))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        note(F.col("earliest").isNotNull() & (F.col("earliest") != order), "repeated id"), note(F.col("needs") & F.col("level").isNull(), "needs itself"),
        note(F.col("answer").isNull(), "no result"), note(F.col("tool").isNull(), "unknown tool"), note(~is_object, "no JSON object"),
        F.when(is_object & F.col("tool").isNotNull(), _problems(F.when(is_object, F.col("parsed")), F.col("parameters"))).otherwise(F.array().cast("array<string>")),
    )
    arguments = F.when(is_object, F.to_json("parsed")).otherwise(F.coalesce(F.to_json(F.struct(F.col("arguments").alias("text"))), F.lit("{}")))
    text = lambda value: F.expr(f"substring(to_json(array({value})), 2, length(to_json(array({value}))) - 2)")
    record = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), text("call_id"), F.lit(',"name":'), text("name"), F.lit(',"result":'), text("answer.result"), F.lit("}"))
    level = F.when(F.col("needs"), F.col("level")).otherwise(F.lit(0))
    found = linked.select("conv_id", level.alias("level"), "turn", "position", "call_id", "name", F.col("answer.rt").alias("result_turn"), problems.alias("problems"), record.alias("record"))
    lost = orphans.select(
        F.col("rc").alias("conv_id"), F.lit(None).cast("int").alias("level"), F.col("rt").alias("turn"), F.lit(0).alias("position"), F.col("ri").alias("call_id"), F.lit(None).cast("string").alias("name"),
        F.col("rt").alias("result_turn"), F.array(F.lit("no call")).alias("problems"), F.concat(F.lit('{"id":'), text("ri"), F.lit(',"result":'), text("result"), F.lit("}")).alias("record"),
    )
    return found.unionByName(lost).withColumn("valid", F.size("problems") == 0)
