"""Format chats with tool calls: link results to calls, order them and write canonical JSON.

A chat is a table of messages. A tool call has role ``call``, an identifier, the tool's name,
its arguments as JSON text, and the identifiers of calls whose results it needs; its result
has role ``tool`` and the same identifier. All steps are joins, aggregates and expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.functions.json import json_parts, single_json
from gazette.session import shared_root, use_json_semantics

_KEY = ["conv_id", "call_id"]


def argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``parsed`` arguments and ``errors``, what is wrong with them.

    ``tools`` has tool, parameter, type (string, number, boolean, array, object) and required.
    """
    rules = F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", "required"))))
    unique = tools.dropna(subset=["tool", "parameter"]).groupBy("tool", "parameter").agg(F.min("type").alias("type"), F.max("required").alias("required"))
    known = calls.join(unique.groupBy("tool").agg(rules.alias("rules")), "tool", "left").select("*", *json_parts(F.col("arguments")))
    # One value and nothing after it; other text stays as it is.
    known = known.withColumn("parsed", single_json(F.col("__one"), F.col("__two"), F.col("__v0"))).drop("__one", "__two", "__v0")
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.expr("try_variant_get(parsed, '$', 'map<string, variant>')"))
    typed = known.withColumn("given", F.transform_values(given, lambda _, value: F.schema_of_variant(value)))
    kind = lambda shape: (
        F.when(shape == "STRING", "string").when(shape == "BOOLEAN", "boolean").when(shape.startswith("ARRAY"), "array")
        .when(shape.startswith("OBJECT"), "object").when(shape == "VOID", "null").otherwise("number")
    )
    wrong = F.transform(
        F.filter(F.map_entries("given"), lambda e: F.coalesce(F.col("rules")[e["key"]]["type"] != kind(e["value"]), F.lit(True))),
        lambda e: F.concat(F.when(F.col("rules")[e["key"]].isNull(), "unknown ").otherwise("wrong type: "), e["key"]),
    )
    missing = F.transform(
        F.filter(F.map_entries("rules"), lambda e: e["value"]["required"] & ~F.array_contains(F.map_keys("given"), e["key"])),
        lambda e: F.concat(F.lit("missing "), e["key"]),
    )
    errors = (
        F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.sort_array(F.concat(wrong, missing)))
    )
    return typed.withColumn("errors", errors).drop("rules", "given")


def _places(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each call's place in its chat: after the results of all calls it needs.

    Every round places the calls whose needs are placed, so there are as many rounds as the
    longest chain of needs. Calls that need each other in a circle stay without a place.
    """
    shared_root(calls.sparkSession)
    ends = calls.select(*_KEY, "turn").join(results.select(*_KEY, F.col("turn").alias("result_turn")), _KEY, "left")
    needs = calls.select(*_KEY, F.explode(F.array_distinct("needs")).alias("needed"))
    real = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = needs.join(real, ["conv_id", "needed"]).checkpoint()  # what is no call holds nothing up
    # A result stands right after its call, or where it came in if that is later.
    end = lambda place: F.greatest(place + 1, F.coalesce("result_turn", F.lit(0)))
    free = ends.join(needs.select(*_KEY).distinct(), _KEY, "left_anti")
    placed = free.select(*_KEY, F.col("turn").alias("place"), end(F.col("turn")).alias("end")).checkpoint()
    waiting, fresh = needs, placed
    done = [placed]
    while not waiting.isEmpty():
        met = fresh.select("conv_id", F.col("call_id").alias("needed"), F.col("end").alias("after"))
        # ``after`` keeps the latest result so far of the needs already met.
        state = waiting if "after" in waiting.columns else waiting.withColumn("after", F.lit(None).cast("int"))
        state = state.join(met.withColumnRenamed("after", "now"), ["conv_id", "needed"], "left")
        state = state.select(*_KEY, "needed", F.coalesce("after", "now").alias("after")).checkpoint()
        ready = state.groupBy(*_KEY).agg(F.max("after").alias("after"), F.count_if(F.col("after").isNull()).alias("open")).where("open = 0")
        place = F.greatest(F.col("turn"), F.col("after") + 1)
        fresh = ready.join(ends, _KEY).select(*_KEY, place.alias("place"), end(place).alias("end")).checkpoint()
        if fresh.isEmpty():
            break
        done.append(fresh)
        waiting = state.join(fresh.select(*_KEY), _KEY, "left_anti")
    every = done[0]
    for part in done[1:]:
        every = every.unionAll(part)
    return every


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: conv_id, place, turn, role, call_id, errors and its JSON record.

    ``messages`` has conv_id, turn, role, text, call_id, tool, arguments and needs. Sorting a
    chat by place, turn and call_id puts every call before its result and after the results
    it needs. Records have sorted keys and no spaces. Of calls (or results) that share an
    identifier, the first is linked and the others are errors, as are those without an
    identifier, results without a call, calls without a result and calls in a circle. All
    keep their full record. Nulls become null fields.
    """
    use_json_semantics(messages.sparkSession)
    shared_root(messages.sparkSession)
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "needs"]
    is_linked = F.coalesce(F.col("role").isin("call", "tool"), F.lit(False))
    plain = messages.select(*columns).where(~is_linked)
    # Rows may be equal in all columns, so a number tells them apart; the checkpoint fixes it.
    linked = messages.select(*columns).where(is_linked).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    order = F.struct("turn", "tool", "arguments", "text", "needs", "row")
    first = linked.dropna(subset=_KEY).groupBy(*_KEY, "role").agg(F.min(order).alias("first"))
    first = first.select(*_KEY, "role", "first.*").checkpoint()
    calls, results = first.where("role = 'call'"), first.where("role = 'tool'")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fault = F.when(named, "repeated identifier").otherwise("no identifier")
    others = linked.join(first.select("row"), "row", "left_anti").withColumn("fault", fault)

    checked = argument_errors(calls, tools).join(_places(calls, results).select(*_KEY, "place", "end", F.lit(True).alias("placed")), _KEY, "left")
    answers = results.select(*_KEY, F.lit(True).alias("answered"))
    checked = checked.join(answers.hint("shuffle_hash"), _KEY, "left")
    note = lambda wrong, text: F.when(wrong, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    call_errors = F.concat("errors", note(F.col("answered").isNull(), "no result"), note(F.col("placed").isNull(), "circular needs"))
    record = lambda *fields: F.to_json(F.to_variant_object(F.struct(*fields)))
    content = F.coalesce(F.col("parsed"), F.expr("arguments::variant"))
    call_record = record(content.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.lit("assistant").alias("role"))
    called = checked.select(
        "conv_id", F.coalesce("place", "turn").alias("place"), "turn", "role", "call_id", call_errors.alias("errors"), call_record.alias("record")
    )
    other_calls = argument_errors(others.where("role = 'call'"), tools).select(
        "conv_id", F.col("turn").alias("place"), "turn", "role", "call_id", F.concat("errors", F.array("fault")).alias("errors"), call_record.alias("record")
    )
    ends = checked.select(*_KEY, F.coalesce("end", F.col("turn") + 1).alias("end"), F.col("tool").alias("called"), F.lit(True).alias("found"))
    every_result = results.withColumn("fault", F.lit(None).cast("string")).unionByName(others.where("role = 'tool'"))
    answered = every_result.join(ends.hint("shuffle_hash"), _KEY, "left").select(
        "conv_id", F.coalesce("end", "turn").alias("place"), "turn", "role", "call_id",
        F.concat(note(F.col("found").isNull() & named, "no such call"), F.array_compact(F.array("fault"))).alias("errors"),
        record(F.col("text").alias("content"), F.col("call_id").alias("id"), F.coalesce("called", "tool").alias("name"), "role").alias("record"),
    )
    said = plain.select(
        "conv_id", F.col("turn").alias("place"), "turn", "role", "call_id", F.array().cast("array<string>").alias("errors"),
        record(F.col("text").alias("content"), "role").alias("record"),
    )
    return said.unionAll(called).unionAll(other_calls).unionAll(answered)
