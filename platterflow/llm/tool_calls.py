"""Chat formatting: tool calls linked to their results, in order, as canonical JSON.

Messages of role ``tool_call`` hold ``{"id", "name", "arguments", "after"}`` and messages of
role ``tool`` hold ``{"id", "content"}``; ``after`` names the call whose result a call uses.
Calls and results are hash-joined by conversation and identifier.  The order is topological:
a call's ``step`` is the length of the chain of calls before it, found by doubling the
distance to the ancestor in every round.  Arguments are checked against the tool's schema,
which names a type for each: ``string``, ``bigint``, ``double`` or ``boolean``.

Nothing is dropped.  Calls without a result, results without a call (role ``tool``), texts
that are not JSON, unknown tools and calls in a cycle (``step`` NULL) are rows with their
own ``status``.  Of repeated results of a call the first counts; the others are orphans.
NULL texts give ``null`` contents.  An empty table gives an empty result.  Texts of any length
are read whole.  Columns other than the four below are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.llm.tables import saved


def canonical(json: Column) -> Column:
    """JSON text without white space and with sorted keys; NULL where it is not valid."""
    return F.to_json(F.try_parse_json(json))


def _has_kind(value: Column, kind: str) -> Column:
    """Whether a JSON value is of the wanted type as it stands: ``"5"`` is no number, ``7`` no string.

    Any number passes for ``double``.  JSON's null and missing values are of no type.
    """
    found = F.lower(F.schema_of_variant(value))
    return F.coalesce(found.rlike("^(bigint|double|decimal)") if kind == "double" else found == kind, F.lit(False))


def _argument_errors(arguments: Column, schemas: Mapping[str, Mapping[str, str]]) -> Column:
    """Names of missing or wrongly typed arguments; NULL for unknown tools."""
    checks = F.lit(None).cast("array<string>")
    for tool, wanted in schemas.items():
        wrong = [
            F.when(~_has_kind(F.try_variant_get(arguments, f"$.{name}", "variant"), kind), F.lit(name))
            for name, kind in wanted.items()
        ]
        checks = F.when(F.col("tool") == tool, F.array_compact(F.array(*wrong))).otherwise(checks)
    return checks


def call_steps(calls: DataFrame) -> DataFrame:
    """Number of calls in the chain before each call; NULL for cycles.

    ``calls`` has ``conv_id``, ``call_id`` and ``after``.  Each round doubles the distance
    covered, so a chain of n calls takes log2(n) rounds.
    """
    calls = calls.groupBy("conv_id", "call_id").agg(F.min("after").alias("after"))
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = saved(
        calls.join(known, ["conv_id", "after"], "left").select(
            "conv_id",
            "call_id",
            F.when(F.col("known"), F.col("after")).alias("ahead"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step"),
        ),
        "call-steps",
    )
    total = state.count()
    reach = 1
    while reach <= total and state.where("ahead IS NOT NULL").limit(1).count():
        further = state.select(
            "conv_id", F.col("call_id").alias("ahead"), F.col("ahead").alias("next"), F.col("step").alias("more")
        )
        state = saved(
            state.join(further, ["conv_id", "ahead"], "left").select(
                "conv_id", "call_id", F.col("next").alias("ahead"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
            ),
            "call-steps",
        )
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("ahead").isNull(), F.col("step")).alias("step"))


def format_chats(messages: DataFrame, schemas: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """One row per message, each call together with its result.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``, ``turn``,
    ``step``, ``role``, ``call_id``, ``status`` and ``message`` (canonical JSON); sorting a
    conversation by ``step`` and ``turn`` keeps every call behind the calls it uses.
    """
    body = F.try_parse_json("text")
    parsed = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        body.alias("body"),
        F.try_variant_get(body, "$.id", "string").alias("call_id"),
    )
    is_call, is_result = F.col("role").eqNullSafe("tool_call"), F.col("role").eqNullSafe("tool")
    plain = parsed.where(~is_call & ~is_result).select(
        "conv_id", "turn", F.lit(None).cast("long").alias("step"), "role", F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("status"),
        canonical(F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"})).alias("message"),
    )
    calls = parsed.where(is_call).select(
        "conv_id", "turn", "call_id", "text",
        F.try_variant_get("body", "$.name", "string").alias("tool"),
        F.try_variant_get("body", "$.after", "string").alias("after"),
        F.try_variant_get("body", "$.arguments", "variant").alias("arguments"),
    )
    first = F.min_by(F.struct("turn", "text", F.try_variant_get("body", "$.content", "string").alias("content")), F.struct("turn", "text"))
    results = parsed.where(is_result)
    answers = results.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(first.alias("result"))
    linked = (
        calls.join(answers, ["conv_id", "call_id"], "left")
        .join(call_steps(calls.where("call_id IS NOT NULL").select("conv_id", "call_id", "after")), ["conv_id", "call_id"], "left")
        .withColumn("errors", _argument_errors(F.col("arguments"), schemas))
    )
    status = (
        F.when(F.col("call_id").isNull(), "invalid json")
        .when(F.col("step").isNull(), "cycle")
        .when(F.col("errors").isNull(), "unknown tool")
        .when(F.size("errors") > 0, F.concat(F.lit("bad arguments: "), F.array_join("errors", ", ")))
        .when(F.col("result").isNull(), "no result")
        .otherwise("linked")
    )
    message = F.to_json(
        F.struct(
            "arguments", F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result"),
            F.lit("tool_call").alias("role"), F.when(F.col("call_id").isNull(), F.col("text")).alias("text"),
        )
    )
    used = calls.where("call_id IS NOT NULL").select("conv_id", "call_id").distinct().join(answers, ["conv_id", "call_id"])
    # Equal results are counted, and the one that a call took is left out of the count.
    same = ["conv_id", "call_id", "turn", "text"]
    taken = used.select("conv_id", "call_id", F.col("result.turn").alias("turn"), F.col("result.text").alias("text"), F.lit(1).alias("taken"))
    left_over = F.col("copies") - F.coalesce("taken", F.lit(0))
    orphans = (
        results.groupBy(*same, "role").agg(F.count(F.lit(1)).alias("copies"))
        .join(taken, same, "left")
        .select(*same, "role", F.explode(F.array_repeat(F.lit(0), left_over.cast("int"))))
    )
    return (
        plain.unionByName(
            linked.select("conv_id", "turn", "step", F.lit("tool_call").alias("role"), "call_id", status.alias("status"), canonical(message).alias("message"))
        )
        .unionByName(
            orphans.select(
                "conv_id", "turn", F.lit(None).cast("long").alias("step"), "role", "call_id", F.lit("no call").alias("status"),
                canonical(F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"})).alias("message"),
            )
        )
    )
