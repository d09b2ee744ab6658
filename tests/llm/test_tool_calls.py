import json

import pytest
from pyspark.sql.functions import lit

from quayside.llm.json_values import canonical, parse
from quayside.llm.tool_calls import format_chats, validate_and_sort_calls
from quayside.llm.tool_schemas import iter_violations
from tests.comparison import make_df

# The tool definition and all chat messages below are synthetic test data.
TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "number"}},
    }
}
SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)


def call(call_id, uses=None, name="add", arguments=None):
    arguments = arguments or json.dumps({"a": {"$result": uses} if uses else 1})
    return {"id": call_id, "name": name, "arguments": arguments}


def asks(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="2"):
    return conv_id, turn, "tool", text, None, call_id


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def collect_transcripts(rows, **options):
    conflicting_columns = {name: lit(0) for name in ("chat", "json", "place", "part")}
    input_df = make_df(rows, SCHEMA).withColumns(conflicting_columns)
    return {
        (r.conv_id, r.part): r
        for r in format_chats(input_df, TOOLS, **options).collect()
    }


def test_tool_results_follow_their_calls_and_all_issues_are_reported(join_strategy):
    transcripts = collect_transcripts(
        [
            make_message(1, 0, 'Add "é"\n'),
            asks(
                1,
                1,
                call("b", uses="a"),
                call("a", arguments='{ "z": 1e2, "a": 1.50 }'),
            ),
            make_message(1, 2, "Done.", "assistant"),
            make_tool_response(1, 3, "b", "B"),
            make_tool_response(1, 4, "a", "A"),
            make_tool_response(1, 4, "a", "A"),
            asks(
                2, 0, call("a", uses="later"), call("b", name="other"), call(None), None
            ),
            asks(
                2,
                1,
                call("a"),
                call("later", uses="b"),
                call("c", arguments='{"a": "one"}'),
            ),
            *[
                make_tool_response(2, turn, call_id)
                for turn, call_id in enumerate([*"aabcx", None], 2)
            ],
        ]
    )
    assert transcripts[1, 0][2:7] == (5, 2, 2, [], True)
    assert transcripts[1, 0].json == (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"a":1.5,"z":100},"id":"a","name":"add"},'
        '{"arguments":{"a":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":"A","role":"tool","tool_call_id":"a"},'
        '{"content":"B","role":"tool","tool_call_id":"b"},'
        '{"content":"Done.","role":"assistant"}]}'
    )
    assert transcripts[2, 0][2:5] == (8, 7, 3) and not transcripts[2, 0].valid
    assert set(transcripts[2, 0].issues) == {
        *[
            "a: unknown dependency",
            "b: unknown tool",
            "a: duplicate id",
            "a: duplicate result",
        ],
        *["later: missing result", "c: $.a type", "x: orphan result", "orphan result"],
        *["missing id", "missing result", "unknown tool", "malformed arguments"],
    }


def test_splits_long_chat_into_ordered_parts_and_preserves_edge_case_rows():
    long_chat = [
        make_message(1, turn // 2, f"{turn // 2}-{turn % 2}") for turn in range(2500)
    ]
    edge_cases = [
        make_message(None, None, None, None),
        make_message(None, 5, ""),
        make_message(2, 0, "x" * 1_000_000),
    ]
    transcripts = collect_transcripts(
        long_chat[::-1] + edge_cases + edge_cases, part_messages=1000
    )
    parts = {key: json.loads(row.json)["messages"] for key, row in transcripts.items()}
    texts = {
        key: [message["content"] for message in part] for key, part in parts.items()
    }
    assert [len(texts[1, part]) for part in range(3)] == [1000, 1000, 500]
    turns = [int(text.split("-")[0]) for part in range(3) for text in texts[1, part]]
    assert turns == [turn // 2 for turn in range(2500)]
    assert texts[None, 0] == ["", None] and texts[2, 0] == ["x" * 1_000_000]


@pytest.mark.parametrize("rows", [[], [make_message(1, 0, "Hello")]])
def test_chats_without_tool_columns(rows):
    input_df = make_df(rows, SCHEMA).drop("tool_calls", "tool_call_id")
    assert [row.valid for row in format_chats(input_df, {}).collect()] == [True] * len(
        rows
    )


def test_topological_sort_is_stable_and_puts_cycles_last():
    calls = [
        call("a", "b"),
        call("b", "a"),
        call("c", "e"),
        call("d"),
        call("e"),
        call("f", "f"),
    ]
    sorted_calls = validate_and_sort_calls(calls, parse(json.dumps(TOOLS)))
    assert "".join(tool_call["id"] for tool_call in sorted_calls) == "decabf"
    assert [tool_call["faults"] for tool_call in sorted_calls] == [[]] * 3 + [
        ["circular dependency"]
    ] * 3


@pytest.mark.parametrize(
    "text", ["{", "NaN", "[" * 5000 + "]" * 5000, '{"$result":"\\ud800"}']
)
def test_malformed_arguments_are_preserved_as_text(text):
    (validated_call,) = validate_and_sort_calls(
        [call("a", arguments=text)], {"add": {}}
    )
    assert (validated_call["arguments"], validated_call["faults"]) == (
        text,
        ["malformed arguments"],
    )


def test_canonical_json_preserves_precision_and_round_trips():
    value = parse(
        '[1.0, -0, 1E+30, 0.00000001, 12345678901234567890.1230, "\\ud800\\u001f"]'
    )
    assert (
        canonical(value) == '[1,0,1e+30,1e-8,12345678901234567890.123,"\\ud800\\u001f"]'
    )
    assert parse(canonical(value)) == value


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (2.0, {"type": "integer", "minimum": 2, "maximum": 2}, []),
        (True, {"type": ["integer", "null"], "enum": [1]}, ["$ type", "$ enum"]),
        (
            "ab",
            {"minLength": 3, "pattern": "^b", "const": "ab"},
            ["$ pattern", "$ minLength"],
        ),
        (
            [1, "x"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$ maxItems", "$[1] type"],
        ),
        ({"b": 1}, {"required": ["a"]}, ["$.a required"]),
        ({"b": 1}, {"additionalProperties": False}, ["$.b unexpected"]),
        (None, {"anyOf": [{"type": "string"}, {"type": "number"}]}, ["$ anyOf"]),
        (3, {"oneOf": [{"type": "integer"}, {"minimum": 2}]}, ["$ oneOf"]),
        (
            1,
            {"oneOf": [{"type": "integer"}, {"minimum": 2}], "not": {"const": 1}},
            ["$ not"],
        ),
        (
            0,
            {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]},
            ["$ exclusiveMinimum"],
        ),
        (
            [0.3, 0.35, 0, 2e300, -7],
            {"items": {"multipleOf": 0.1}},
            ["$[1] multipleOf"],
        ),
        ([1e300, 3e300], {"items": {"multipleOf": 3}}, ["$[0] multipleOf"]),
        ([1, 1.0], {"uniqueItems": True}, ["$ uniqueItems"]),
        ([1, True], {"uniqueItems": True, "minimum": 5}, []),
        (
            ["a", 2],
            {"prefixItems": [{"type": "string"}], "items": False},
            ["$[1] unexpected"],
        ),
        ({}, {"minProperties": 1, "maxProperties": 1}, ["$ minProperties"]),
        (
            {"x1": "a", "y": 1},
            {
                "patternProperties": {"^x": {"type": "number"}},
                "additionalProperties": False,
            },
            ["$.x1 type", "$.y unexpected"],
        ),
    ],
)
def test_schema_keywords(value, schema, expected):
    assert list(iter_violations(*parse(json.dumps([value, schema])))) == expected


def test_resolves_local_schema_refs_and_rejects_external_refs():
    node = {"required": ["name"], "properties": {"child": {"$ref": "#/$defs/a~1node"}}}
    schema = {"$defs": {"a/node": node}, "$ref": "#/$defs/a~1node"}
    tree = {"name": "a", "child": {"name": "b", "child": {}}}
    assert list(iter_violations(tree, schema)) == ["$.child.child.name required"]
    with pytest.raises(ValueError, match="outside"):
        list(iter_violations(tree, {"$ref": "other.json#/node"}))


@pytest.mark.parametrize("depth, faults", [(100, []), (101, ["malformed arguments"])])
def test_arguments_are_validated_up_to_max_nesting_depth(depth, faults):
    schemas = {"add": {"anyOf": [{"type": "array", "items": {"$ref": "#"}}]}}
    (validated_call,) = validate_and_sort_calls(
        [call("a", arguments="[" * depth + "]" * depth)], schemas
    )
    assert validated_call["faults"] == faults


@pytest.mark.parametrize("exponent, whole", [("9" * 18, True), ("-" + "9" * 18, False)])
def test_extreme_exponents_are_validated_without_expansion(exponent, whole):
    number = parse(f"3e{exponent}")
    schema = parse('{"type": "integer", "multipleOf": 6}')
    assert list(iter_violations(number, schema)) == (
        [] if whole else ["$ type", "$ multipleOf"]
    )
    assert parse(canonical(number)) == number


def test_lone_surrogate_key_is_escaped_in_validation_error():
    schemas = {"add": {"additionalProperties": False}}
    (validated_call,) = validate_and_sort_calls(
        [call("a", arguments='{"\\ud800":1}')], schemas
    )
    assert validated_call["faults"] == ["$.\\ud800 unexpected"]
