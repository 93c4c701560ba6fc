"""All conversations, tools and results here are synthetic test data."""

import functools
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortloom.llm.canonical_json import canonical_json
from cohortloom.llm.dependency_order import topological_levels
from cohortloom.llm.json_schema import schema_violations
from cohortloom.llm.tool_calls import format_messages, link_calls
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}, "any": {}}


def format_tool_call(call_id, name="any", **fields) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, **fields}, indent=1)}</tool_call>"


def result(call_id, content="ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_formats_calls_as_canonical_json_in_dependency_order(spark):
    arguments = {"z": [1, {"b": None, "a": 'é "</tool_call>'}], "a": 1.5}
    dependent_call = format_tool_call(
        "b", "add", arguments='{"n":  2}', depends_on=["a"]
    )
    rows = [
        (1, 0, "user", f" Quoted: {format_tool_call('not a call')}"),
        (
            1,
            1,
            "assistant",
            "Sure.\n" + dependent_call + format_tool_call("a", arguments=arguments),
        ),
        (1, 2, "tool", result("b", {"y": 1, "x": 2}) + result("a")),
    ]
    common = {
        "a": {"id": "a", "name": "any", "problems": [], "step": 0},
        "b": {"id": "b", "name": "add", "problems": [], "step": 1},
    }
    calls = [
        {"arguments": arguments, "depends_on": [], **common["a"]},
        {"arguments": {"n": 2}, "depends_on": ["a"], **common["b"]},
    ]
    results = [
        {"content": "ok", **common["a"]},
        {"content": {"x": 2, "y": 1}, **common["b"]},
    ]
    messages = format_messages(table(spark, TURNS_SCHEMA, rows), TOOLS)
    assert collect_sorted_rows(
        messages.select("turn", "message", "n_calls", "n_results", "valid")
    ) == [
        (0, to_canonical_json({"role": "user", "content": rows[0][3]}), 0, 0, True),
        (
            1,
            to_canonical_json(
                {"role": "assistant", "content": "Sure.", "tool_calls": calls}
            ),
            2,
            0,
            True,
        ),
        (
            2,
            to_canonical_json({"role": "tool", "content": "", "tool_results": results}),
            0,
            2,
            True,
        ),
    ]
    assert not uses_python_udf(messages)


def test_canonical_json_normalizes_numbers(spark):
    numbers = [
        Decimal(digits).scaleb(power)
        for digits in (1, -25, 1002003004)
        for power in range(-45, 46)
    ]
    cases = {
        format(number, style): f"{number:f}" for number in numbers for style in "ef"
    }
    cases |= {"-0e0": "0", "-0.0": "0", "100.00": "100", "1.05": "1.05"}
    cases[r'{"b": [1e2, true, "\" 1.0 2.5E3"], "1.0E2": -1e-7}'] = (
        r'{"1.0E2":-0.0000001,"b":[100,true,"\" 1.0 2.5E3"]}'
    )
    df = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            collect_sorted_rows(
                df.select("text", canonical_json(F.parse_json("text")).alias("found"))
            )
        )
        == cases
    )


def test_number_notation_does_not_affect_message_or_validation(spark):
    def build_conversation(conv_id, number):
        tool_call = format_tool_call("a", "pick", arguments={"n": "?"})
        tool_result = result("a", ["?"])
        texts = {
            "assistant": tool_call.replace('"?"', number),
            "tool": tool_result.replace('"?"', number),
        }
        return [
            (conv_id, turn, role, text)
            for turn, (role, text) in enumerate(texts.items())
        ]

    rows = [
        row
        for conv_id, number in enumerate(["100", "1e2", "100.0", "1e999"])
        for row in build_conversation(conv_id, number)
    ]
    messages = format_messages(
        table(spark, TURNS_SCHEMA, rows),
        {"pick": {"properties": {"n": {"enum": [100]}}}},
    ).collect()
    assert len({row.message for row in messages if row.conv_id < 3}) == 2
    assert [(row.conv_id, row.problems) for row in messages if not row.valid] == [
        (3, ["$.n: enum"])
    ]


def test_link_calls_reports_each_validation_error(spark, any_scale):
    cases = [
        ("assistant", format_tool_call("fine"), [], 1),
        ("tool", result("fine"), [], 0),
        ("assistant", format_tool_call("fine"), ["duplicate_id"], None),
        ("tool", result("fine"), ["duplicate_result"], None),
        ("tool", result("elsewhere"), ["orphan_result"], None),
        ("tool", result("early"), ["result_before_call"], 6),
        ("assistant", format_tool_call("early"), [], 5),
        (
            "assistant",
            format_tool_call("typed", "add", arguments={"n": "2"}),
            ["$.n: type", "unanswered"],
            None,
        ),
        (
            "assistant",
            format_tool_call("odd", "subtract"),
            ["unanswered", "unknown_tool"],
            None,
        ),
        (
            "assistant",
            format_tool_call("lonely", depends_on=["nobody"]),
            ["unanswered", "unknown_dependency"],
            None,
        ),
        (
            "assistant",
            format_tool_call("hen", depends_on=["egg"]),
            ["cyclic_dependency", "unanswered"],
            None,
        ),
        (
            "assistant",
            format_tool_call("egg", depends_on=["hen"]),
            ["cyclic_dependency", "unanswered"],
            None,
        ),
        (
            "assistant",
            format_tool_call("text", arguments="{not json"),
            ["malformed", "unanswered"],
            None,
        ),
        ("assistant", format_tool_call("cut")[:30], ["malformed"], None),
        ("tool", result(None), ["malformed"], None),
    ]
    rows = [(1, turn, role, text) for turn, (role, text, *_) in enumerate(cases)]
    rows += [(2, 0, "assistant", format_tool_call("elsewhere"))]
    links = link_calls(table(spark, TURNS_SCHEMA, rows), TOOLS).filter("conv_id = 1")
    assert collect_sorted_rows(links.select("turn", "problems", "partner_turn")) == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_unclosed_block_does_not_consume_next_block(spark):
    turns = table(
        spark,
        TURNS_SCHEMA,
        [
            (
                1,
                0,
                "assistant",
                format_tool_call("a").removesuffix("</tool_call>")
                + format_tool_call("b"),
            )
        ],
    )
    assert collect_sorted_rows(link_calls(turns, TOOLS).select("id")) == [
        ("a",),
        ("b",),
    ]


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = 'a "quote" < ' * 100_000
    rows = [
        (1, None, "tool", result("a", long_text)),
        *[(1, 5, "assistant", long_text + format_tool_call("a"))] * 2,
    ]
    rows += [(1, 5, None, None), (None, 0, "user", "lost")]
    messages = format_messages(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)), TOOLS
    )
    tool_row, blank_row, first, second = collect_sorted_rows(
        messages.select("turn", "role", "message", "n_calls", "valid")
    )
    assert (
        first == second
        and first[3:] == (1, True)
        and blank_row == (5, None, '{"content":""}', 0, True)
    )
    assert (
        json.loads(tool_row[2])["tool_results"][0]["content"] == long_text
        and tool_row[4]
    )
    assert format_messages(table(spark, TURNS_SCHEMA, []), TOOLS).isEmpty()


def test_topological_levels_use_longest_path_and_are_null_in_or_downstream_of_cycles(
    spark,
):
    rng = random.Random(0)
    parents = {
        node: rng.sample(range(node), min(node, rng.randint(0, 3)))
        for node in range(80)
    }
    parents |= {node: [node - 1] for node in range(80, 600)}

    @functools.cache
    def compute_level(node):
        return max((compute_level(parent) + 1 for parent in parents[node]), default=0)

    edges = [
        (node, parent)
        for node, node_parents in parents.items()
        for parent in node_parents
    ]
    expected = {
        node: compute_level(node)
        for node in sorted({node for edge in edges for node in edge})
    }
    edges += [(700, 701), (701, 702), (702, 700), (703, 702), (703, 599), (704, 704)]
    actual = dict(
        collect_sorted_rows(
            topological_levels(table(spark, "node long, parent long", edges))
        )
    )
    assert actual == expected | dict.fromkeys(range(700, 705))


def test_json_schema_validation(spark):
    schema = {
        "type": "object",
        "required": ["name"],
        "additionalProperties": False,
        "properties": {
            "name": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^[a-z]",
            },
            "size": {"type": "integer", "minimum": 1, "maximum": 9},
            "unit": {"enum": ["cm", 1, {"b": 1, "a": 2}]},
            "parts": {
                "minItems": 1,
                "maxItems": 2,
                "items": {"additionalProperties": {"type": "boolean"}},
            },
        },
    }
    cases = {
        '{"name": "ab", "size": 3.0, "unit": {"a": 2, "b": 1}, "parts": [{"x": true}]}': [],
        '{"name": null}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.name: required", "$: additionalProperties"],
        '{"name": "A", "size": 0.5}': [
            "$.name: minLength",
            "$.name: pattern",
            "$.size: type",
            "$.size: minimum",
        ],
        '{"name": "abcd", "size": 10, "unit": "1"}': [
            "$.name: maxLength",
            "$.size: maximum",
            "$.unit: enum",
        ],
        '{"name": 12, "size": "3", "parts": []}': [
            "$.name: type",
            "$.size: type",
            "$.parts: minItems",
        ],
        '{"name": "ab", "parts": [1, null, {"x": 1}]}': [
            "$.parts: maxItems",
            "$.parts[].*: type",
        ],
    }
    df = table(spark, "text string", [(text,) for text in cases])
    assert (
        dict(
            collect_sorted_rows(
                df.select(
                    "text",
                    schema_violations(F.parse_json("text"), schema).alias("found"),
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.col("value"), {"properties": {"x": {"oneOf": []}}})
