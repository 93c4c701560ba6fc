"""Chat formatting for tool-use conversations: link, order, validate and serialize tool calls and results.

An ``assistant`` turn may contain calls, and a ``tool`` turn may contain results, anywhere in its text:

    <tool_call>{"id": "c2", "name": "fetch", "arguments": {"rank": 1}, "depends_on": ["c1"]}</tool_call>
    <tool_result>{"id": "c2", "content": "..."}</tool_result>

``arguments`` may also be a JSON-encoded string and defaults to an empty object. Ids are scoped to a conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.canonical_json import canonical_json
from cohortloom.llm.dependency_order import topological_levels
from cohortloom.llm.exchange import shuffles_released
from cohortloom.llm.json_schema import schema_violations
from cohortloom.llm.texts import filter_valid_ids, let, sanitize_text
from cohortloom.operators.frames import compute_once
from cohortloom.operators.joins import salted_join
from cohortloom.scratch import pin

# A block ends at the first closing tag outside a JSON string. An unclosed block extends to the start of the next one.
BLOCK_PATTERN_TEMPLATE = (
    r'<{0}>((?:[^"<]++|"(?:[^"\\\n]++|\\.)*+"|"|<(?!/?{0}>))*+)(?:</{0}>)?'
)
CALL = BLOCK_PATTERN_TEMPLATE.format("tool_call")
RESULT = BLOCK_PATTERN_TEMPLATE.format("tool_result")
MAX_TURN = 2**63 - 1


def format_messages(
    turns: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Serialize each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a canonical JSON ``message``.

    ``tools`` maps each tool name to the JSON schema of its arguments. A message has sorted keys, no extra whitespace
    and normalized numbers. It contains the ``role``, the ``content`` outside the blocks, and either ``tool_calls`` in
    dependency order or ``tool_results``, annotated by ``link_calls``. The output also has ``n_calls``, ``n_results``,
    all ``problems`` and ``valid``. Each message remains a separate row, so conversations can be of any length.

    Null text is treated as empty, and a null role is omitted from the message. Duplicate rows count once and get the
    same message. Rows with a null ``conv_id`` are dropped.
    """
    messages = _prepare_messages(turns)
    linked_blocks = link_calls(turns, tools)
    sort_key = F.struct(F.isnull("step"), "step", "position")
    entry = F.struct(
        sort_key.alias("order"),
        "id",
        "name",
        "arguments",
        "depends_on",
        "content",
        "step",
        "problems",
    )
    blocks_by_message = linked_blocks.groupBy("conv_id", "message_key").agg(
        F.sort_array(F.collect_list(entry)).alias("blocks")
    )
    joined = messages.join(
        blocks_by_message.hint("shuffle_hash"), ["conv_id", "message_key"], "left"
    )

    def format_call(block: Column) -> Column:
        fields = (
            block[name].alias(name)
            for name in ("depends_on", "id", "name", "problems", "step")
        )
        return F.struct(F.parse_json(block["arguments"]).alias("arguments"), *fields)

    def format_result(block: Column) -> Column:
        fields = (
            block[name].alias(name) for name in ("id", "name", "problems", "step")
        )
        return F.struct(F.parse_json(block["content"]).alias("content"), *fields)

    calls, results = (
        F.when(F.col("role") == role, F.col("blocks")) for role in ("assistant", "tool")
    )
    text_without_blocks = F.btrim(
        F.regexp_replace("text", _block_pattern(), F.lit("")), F.lit(" \t\r\n")
    )
    message = F.struct(
        F.when(F.isnull("blocks"), F.col("text"))
        .otherwise(text_without_blocks)
        .alias("content"),
        "role",
        F.transform(calls, format_call).alias("tool_calls"),
        F.transform(results, format_result).alias("tool_results"),
    )
    problems = F.sort_array(
        F.array_distinct(F.coalesce(F.flatten("blocks.problems"), F.array()))
    )
    return joined.select(
        "conv_id",
        "turn",
        "role",
        F.to_json(message, {"ignoreNullFields": "true"}).alias("message"),
        F.coalesce(F.array_size(calls), F.lit(0)).alias("n_calls"),
        F.coalesce(F.array_size(results), F.lit(0)).alias("n_results"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )


def link_calls(turns: DataFrame, tools: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """Return one row per tool call or result, with its counterpart, topological level and validation problems.

    For each id, the first call is matched with the first result. Both rows get the call's ``name`` and ``step``, the
    result's ``content`` and the ``partner_turn``. A call's step is greater than those of its dependencies. Null turn
    numbers sort last, and ties are broken by a hash of the turn's content.

    Calls can be flagged with ``malformed``, ``duplicate_id``, ``unknown_tool``, ``unanswered``, ``unknown_dependency``,
    ``cyclic_dependency`` and any schema violations. Results can be flagged with ``malformed``, ``duplicate_result``,
    ``orphan_result`` and ``result_before_call``.
    """
    with shuffles_released(turns.sparkSession):
        blocks = pin(_parse_blocks(_prepare_messages(turns), tools).distinct())
        call_result_pairs = pin(_pair_calls_with_results(blocks))
    joined = salted_join(
        blocks, call_result_pairs, ["node"], "left", method="shuffle_hash"
    )

    is_call = F.col("is_call")
    has_id = F.isnotnull("id")
    is_first = F.col("place") == F.when(is_call, F.col("call.place")).otherwise(
        F.col("result.place")
    )
    checks = {
        "malformed": ~has_id,
        "duplicate_id": is_call & ~is_first,
        "unanswered": is_call & is_first & F.isnull("result"),
        "unknown_dependency": is_call & is_first & F.col("dangling"),
        "cyclic_dependency": is_call & is_first & F.isnull("step"),
        "duplicate_result": ~is_call & ~is_first,
        "orphan_result": ~is_call & has_id & F.isnull("call"),
        "result_before_call": ~is_call
        & (F.col("place.turn") < F.col("call.place.turn")),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return joined.select(
        "conv_id",
        "turn",
        F.col("place.message_key").alias("message_key"),
        F.col("place.position").alias("position"),
        "is_call",
        "id",
        F.when(is_call, F.col("name")).when(is_first, F.col("call.name")).alias("name"),
        "arguments",
        "depends_on",
        F.when(~is_call, F.col("content"))
        .when(is_first, F.col("result.content"))
        .alias("content"),
        F.when(
            is_first,
            F.when(is_call, F.col("result.turn")).otherwise(F.col("call.turn")),
        ).alias("partner_turn"),
        F.when(is_first, F.col("step")).alias("step"),
        F.sort_array(F.array_union(problems, "faults")).alias("problems"),
    )


def _block_pattern() -> Column:
    return F.when(F.col("role") == "assistant", CALL).otherwise(RESULT)


def _prepare_messages(turns: DataFrame) -> DataFrame:
    messages = filter_valid_ids(turns, "conv_id").select(
        "conv_id", F.col("turn").cast("long"), "role", sanitize_text()
    )
    return messages.withColumn("message_key", F.xxhash64("turn", "role", "text"))


def _parse_blocks(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Parse each block and record in ``faults`` the validation errors that do not depend on other blocks."""
    is_call = F.col("role") == "assistant"
    bodies = F.posexplode(F.regexp_extract_all("text", _block_pattern(), 1)).alias(
        "position", "body"
    )
    candidate_messages = messages.filter(F.col("role").isin("assistant", "tool"))
    blocks = candidate_messages.select("conv_id", "turn", "role", "message_key", bodies)
    blocks = compute_once(blocks, body=F.try_parse_json("body"))

    def get_field(name: str, data_type: str) -> Column:
        return F.try_variant_get("body", f"$.{name}", data_type)

    def parse_arguments(text: Column) -> Column:
        return F.try_parse_json(
            F.when(text.startswith('"'), get_field("arguments", "string")).otherwise(
                text
            )
        )

    arguments = let(
        F.coalesce(F.to_json(get_field("arguments", "variant")), F.lit("{}")),
        parse_arguments,
    )
    identifier_cols = {name: get_field(name, "string") for name in ("id", "name")}
    blocks = compute_once(blocks, **identifier_cols, parsed=F.when(is_call, arguments))

    raw_dependencies = get_field("depends_on", "array<string>")
    is_malformed = F.isnull("parsed") | (
        F.isnull(raw_dependencies) & F.isnotnull(get_field("depends_on", "string"))
    )
    errors = F.when(~is_call | F.isnull("body"), F.array()).when(
        is_malformed, F.array(F.lit("malformed"))
    )
    for name, schema in tools.items():
        errors = errors.when(
            F.col("name") == name, schema_violations(F.col("parsed"), schema)
        )
    dependencies = F.sort_array(
        F.array_distinct(F.array_compact(F.coalesce(raw_dependencies, F.array())))
    )
    location = F.struct(
        F.coalesce("turn", F.lit(MAX_TURN)).alias("turn"), "message_key", "position"
    )
    return blocks.select(
        "conv_id",
        "turn",
        location.alias("place"),
        is_call.alias("is_call"),
        # Give each block without an id a unique join key, since null keys would all be shuffled to one task.
        F.coalesce(
            _node_key(F.col("id")),
            F.concat_ws("/", "conv_id", "message_key", "position"),
        ).alias("node"),
        "id",
        "name",
        F.when(F.isnotnull("body"), canonical_json(F.col("parsed"))).alias("arguments"),
        F.when(is_call, dependencies).alias("depends_on"),
        F.when(~is_call, canonical_json(get_field("content", "variant"))).alias(
            "content"
        ),
        errors.otherwise(F.array(F.lit("unknown_tool"))).alias("faults"),
    )


def _node_key(call_id: Column) -> Column:
    return F.concat(F.col("conv_id").cast("string"), F.lit(":"), call_id)


def _pair_calls_with_results(blocks: DataFrame) -> DataFrame:
    """Return each id's first ``call`` and ``result``, its ``step`` and a ``dangling`` flag for unknown dependencies."""
    blocks_with_id = blocks.filter(F.isnotnull("id"))
    call = F.struct(
        "place", "turn", "name", F.transform("depends_on", _node_key).alias("parents")
    )
    calls = pin(
        blocks_with_id.filter("is_call").groupBy("node").agg(F.min(call).alias("call"))
    )
    result = F.struct("place", "turn", "content")
    results = (
        blocks_with_id.filter("not is_call")
        .groupBy("node")
        .agg(F.min(result).alias("result"))
    )

    edges = calls.select("node", F.explode("call.parents").alias("parent"))
    dangling_edges = salted_join(
        edges, calls.select(F.col("node").alias("parent")), ["parent"], "left_anti"
    )
    steps = topological_levels(edges).withColumn("ordered", F.lit(True))
    calls_with_steps = calls.join(steps, "node", "left").join(
        dangling_edges.select("node", F.lit(True).alias("dangling")).distinct(),
        "node",
        "left",
    )
    step = F.when(F.col("ordered"), F.col("step")).otherwise(0)
    calls_with_steps = calls_with_steps.select(
        "node",
        F.col("call").dropFields("parents").alias("call"),
        step.alias("step"),
        "dangling",
    )
    return calls_with_steps.join(results.hint("shuffle_hash"), "node", "full")
