"""Tool calls of conversations: linked to results, ordered, validated, serialised.

Everything is joins and column functions over three tables, so a conversation
with very many calls is spread like any other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.session import cut_lineage

_ID = ["conv_id", "call_id"]
#: Type names of argument schemas, and how a parsed value of each is described.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
          "array": "ARRAY.*", "object": "OBJECT.*"}


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): a call's step is one more than that of its parent.

    A call without a parent, or whose parent is unknown, has step 0; a call that
    waits for itself has NULL.  The distance looked back doubles every round, so
    the rounds grow with the logarithm of the longest chain.
    """
    known = calls.where("call_id is not null").groupBy(_ID).agg(F.min("parent_id").alias("parent_id"))
    parents = known.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("present"))
    state = cut_lineage(known.join(parents, ["conv_id", "parent_id"], "left").select(
        *_ID, F.when(F.col("present"), F.col("parent_id")).alias("up"), F.when(F.col("present"), 1).otherwise(0).alias("step")))
    for _ in range(math.ceil(math.log2(state.count() + 2)) + 1):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = cut_lineage(state.join(above, ["conv_id", "up"], "left").select(
            *_ID, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
    return state.select(*_ID, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its result, step, problems and canonical JSON.

    ``calls``: conv_id, call_id, name, arguments (JSON text), parent_id (the call
    it builds on, or NULL).  ``results``: conv_id, call_id, turn, content; the
    earliest result of a call counts.  ``schemas``: name, parameter, type,
    required.  Returns ``conv_id``, ``call_id``, ``name``, ``step`` (ordering by
    conversation and step puts every call after what it needs), ``problems`` (an
    array, empty for a valid call) and ``canonical`` (keys sorted, no spaces).
    Calls that repeat an identifier are reported as often as they occur; a call
    without an identifier has no result and no step.
    """
    first = results.groupBy(_ID).agg(F.min_by("content", F.struct("turn", "content")).alias("result"), F.lit(True).alias("answered"))
    rules = schemas.groupBy("name").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("rules"))
    linked = (calls.join(first, _ID, "left").join(call_steps(calls), _ID, "left").join(rules, "name", "left")
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("given", F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.from_json("arguments", "map<string,variant>"))))
    kinds = F.transform_values("given", lambda _, value: F.schema_of_variant(value))
    pattern = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    wrong = F.transform(F.filter("rules", lambda r: F.coalesce(
        ~F.rlike(F.try_element_at(kinds, r["parameter"]), F.concat(F.lit("^(?:"), F.try_element_at(pattern, r["type"]), F.lit(")$"))),
        r["required"] & ~F.array_contains(F.map_keys("given"), r["parameter"]))),
        lambda r: F.concat(F.when(F.array_contains(F.map_keys("given"), r["parameter"]), "type:").otherwise("missing:"), r["parameter"]))
    extra = F.transform(F.array_except(F.map_keys("given"), F.transform("rules", lambda r: r["parameter"])),
                        lambda name: F.concat(F.lit("unknown:"), name))
    alone = F.array_compact(F.array(
        F.when(F.col("given").isNull(), "arguments are not a JSON object"), F.when(F.col("rules").isNull(), "unknown tool"),
        F.when(F.col("answered").isNull(), "no result"), F.when(F.col("step").isNull(), "no order")))
    none = F.array().cast("array<string>")
    return linked.select(
        *_ID, "name", "step", F.array_sort(F.concat(alone, F.coalesce(wrong, none), F.coalesce(extra, none))).alias("problems"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result")).alias("canonical"))
