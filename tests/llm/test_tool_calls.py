"""Test tool call linking, ordering, validation and serialization on synthetic conversations."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from daybeat.llm.json_schema import conforms_to_schema
from daybeat.llm.tool_calls import TOOL_CALLS_SCHEMA, format_conversations
from tests.llm.corpus import assert_no_python_udfs, frame, with_conflicting_columns
from tests.support import collect_sorted

BASE_MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_MESSAGE_SCHEMA = (
    f"{BASE_MESSAGE_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
TOOLS = {
    "find": {
        "type": "object",
        "required": ["q"],
        "properties": {"q": {"type": "string"}},
    }
}


def call(call_id, *depends_on, name="find", arguments='{"q": "x"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def asks(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls))


def make_tool_response(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, None, call_id)


def canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_shuffled_logs_are_sorted_in_dependency_order(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for conv_id in range(60):
        messages = []
        for turn in range(0, rng.randint(1, 4) * 2, 2):
            ids = [f"c{turn}-{n}" for n in range(rng.randint(1, 7))]
            dependencies = {
                call_id: rng.sample(ids[:n], min(n, 2))[n % 2 :]
                for n, call_id in enumerate(ids)
            }
            rng.shuffle(ids)
            arguments = {
                "q": 'é "quoted"\n',
                "b": [1, {"z": None, "y": 2.5}],
                "a": True,
            }
            arguments_json = json.dumps(arguments, indent=rng.randint(0, 3))
            input_calls = [
                call(call_id, *dependencies[call_id], arguments=arguments_json)
                for call_id in ids
            ]
            rows += [
                (conv_id, turn, "user", "Look it up"),
                asks(conv_id, turn + 1, *input_calls),
            ]
            rows += [
                make_tool_response(
                    conv_id, rng.randint(0, 20), call_id, f"for {call_id}"
                )
                for call_id in ids
            ]
            sorter, order = TopologicalSorter(dependencies), []
            sorter.prepare()
            while ready := sorted(sorter.get_ready(), key=ids.index):
                sorter.done(*ready)
                order += ready
            expected_calls = [
                {"id": call_id, "name": "find", "arguments": arguments}
                for call_id in order
            ]
            messages += [{"role": "user", "content": "Look it up"}]
            messages += [{"role": "assistant", "tool_calls": expected_calls}]
            messages += [
                {"role": "tool", "content": f"for {i}", "tool_call_id": i}
                for i in order
            ]
        expected.append(
            (conv_id, len(messages), [], canonical_json({"messages": messages}))
        )
    rng.shuffle(rows)
    result = format_conversations(frame(spark, rows, TOOL_MESSAGE_SCHEMA), TOOLS)
    assert collect_sorted(result, "conv_id", "messages", "problems", "json") == expected
    assert_no_python_udfs(result)


def test_validation_errors_are_reported_without_dropping_messages(spark):
    rows_by_problem = {
        "unknown_tool": [
            asks(0, 0, call("a", name="other")),
            make_tool_response(0, 1, "a"),
        ],
        "malformed_arguments": [
            asks(1, 0, call("a", arguments='{"q": ')),
            make_tool_response(1, 1, "a"),
        ],
        "invalid_arguments": [
            asks(2, 0, call("a", arguments='{"q": 1}')),
            make_tool_response(2, 1, "a"),
        ],
        "dependency_cycle": [asks(3, 0, call("a", "a")), make_tool_response(3, 1, "a")],
        "unknown_dependency": [
            *[asks(4, 0, call("a", "b")), make_tool_response(4, 1, "a")],
            *[asks(4, 2, call("b", "a")), make_tool_response(4, 3, "b")],
        ],
        "missing_result": [asks(5, 0, call("a"))],
        "orphan_result": [
            asks(6, 0, call("a")),
            make_tool_response(6, 1, "a"),
            make_tool_response(6, 2, "a", "again"),
        ],
        "missing_result repeated_call_id": [
            asks(7, 0, call("a"), call("a")),
            make_tool_response(7, 1, "a"),
        ],
        "": [
            asks(8, 0, call("a")),
            asks(8, 1, call("b", "a")),
            *(make_tool_response(8, 2, i) for i in "ab"),
        ],
    }
    result = format_conversations(
        frame(spark, sum(rows_by_problem.values(), []), TOOL_MESSAGE_SCHEMA), TOOLS
    )
    actual = collect_sorted(result, "conv_id", "problems", "json")
    assert [" ".join(problems) for _, problems, _ in actual] == list(rows_by_problem)
    parsed = [json.loads(text)["messages"] for *_, text in actual]
    assert list(map(len, parsed)) == list(map(len, rows_by_problem.values()))
    assert parsed[1][0]["tool_calls"][0]["arguments"] == '{"q": '
    assert [message.get("tool_call_id") for message in parsed[8]] == [
        None,
        "a",
        None,
        "b",
    ]


SCHEMA_CASES = [
    ({"type": "integer"}, [1, 4.0], [1.5, "2", None, True]),
    ({"minimum": 1, "exclusiveMaximum": 5}, [1, 4.5, "9"], [0, 5]),
    (
        {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
        ["aé", None],
        ["abc", "b", 1],
    ),
    (
        {"enum": ["1", 2, None, {"a": 1, "b": 2}]},
        ["1", 2, None, {"b": 2, "a": 1}],
        [1, "2", {}],
    ),
    (
        {"items": {"type": "number"}, "minItems": 1},
        [[1, 2.5], "no array"],
        [[], [1, "2"], [None]],
    ),
    (
        {"required": ["a"], "additionalProperties": {"const": None}},
        [{"a": None}],
        [{}, {"a": 1}],
    ),
    ({"oneOf": [{"type": "number"}, {"type": "integer"}]}, [1.5], [1, "a"]),
    ({"anyOf": [{"type": "boolean"}, {"type": "array"}]}, [False, []], [0, {}]),
    (
        {
            "properties": {"a": {"items": {"required": ["b"]}}},
            "additionalProperties": False,
        },
        [{}, {"a": [{"b": 1}]}],
        [{"a": [{"b": 1}, {"c": 1}]}, {"A": 1}],
    ),
]


@pytest.mark.parametrize(("schema", "good", "bad"), SCHEMA_CASES)
def test_schema_keywords(spark, schema, good, bad):
    values_df = frame(spark, [*enumerate(map(json.dumps, good + bad))])
    validated_df = values_df.select(
        "doc_id", conforms_to_schema(F.parse_json("text"), schema).alias("good")
    )
    assert [is_valid for _, is_valid in collect_sorted(validated_df)] == [True] * len(
        good
    ) + [False] * len(bad)


def test_unsupported_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="uniqueItems"):
        conforms_to_schema(F.col("value"), {"uniqueItems": True})


def test_large_conversations_are_split_without_separating_results_from_calls(spark):
    rows = [(1, turn, "user", "long") for turn in range(25)]
    rows += [asks(1, 3, call("a")), make_tool_response(1, 24, "a")]
    rows += [(2, 0, "user", f"tie {n}") for n in range(200)]
    result = format_conversations(
        frame(spark, rows, TOOL_MESSAGE_SCHEMA), TOOLS, turns_per_part=10
    )
    actual = collect_sorted(result, "conv_id", "part", "messages", "problems")
    assert actual[:3] == [(1, 0, 12, []), (1, 1, 10, []), (1, 2, 5, [])]
    sizes = [num_messages for _, _, num_messages, _ in actual[3:]]
    assert sum(sizes) == 200 and max(sizes) < 40


def test_concatenated_chunks_match_unsplit_conversation(spark):
    # Synthetic conversations with ties at every turn, skewed towards turn 4 and null turns.
    turns = [*range(10)] * 5 + [4] * 300 + [None] * 45
    rows = []
    for conv_id in (None, 1):
        rows += [
            (conv_id, turn, "user", f"line {n} at {turn}")
            for n, turn in enumerate(turns)
        ]
        rows += [asks(conv_id, n % 10, call(f"a{n}"), call(f"b{n}")) for n in range(20)]
        rows += [
            make_tool_response(conv_id, n, f"{prefix}{n}")
            for n in range(20)
            for prefix in "ab"
        ]
        rows += [asks(conv_id, 9, call("unmet", "never"))]
    rows += [rows[0], make_tool_response(1, 3, "a3")] * 3000
    random.Random(2).shuffle(rows)
    messages_df = frame(spark, rows, TOOL_MESSAGE_SCHEMA)
    unsplit_rows = collect_sorted(
        format_conversations(messages_df, TOOLS, turns_per_part=10_000),
        "conv_id",
        "json",
    )
    split_rows = format_conversations(messages_df, TOOLS, turns_per_part=10).collect()
    assert len(unsplit_rows) == 2
    for conv_id, text in unsplit_rows:
        chunks = sorted(
            (row for row in split_rows if row.conv_id == conv_id),
            key=lambda row: row.piece,
        )
        concatenated = [
            message for row in chunks for message in json.loads(row.json)["messages"]
        ]
        assert concatenated == json.loads(text)["messages"]
        assert [row.piece for row in chunks] == list(range(23))
        assert max(row.messages for row in chunks) <= 22
        problem_markers = {
            "missing_result": "unmet",
            "missing_turn": "None",
            "unknown_dependency": "unmet",
        }
        for row in chunks:
            assert row.problems == [
                name for name, marker in problem_markers.items() if marker in row.json
            ]


def test_duplicate_rows_do_not_split_short_conversation(spark):
    # Synthetic conversation in which one message is duplicated many times.
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}") for turn in range(6)
    ]
    result = format_conversations(
        frame(spark, rows + [rows[2]] * 100_000, BASE_MESSAGE_SCHEMA), TOOLS
    )
    expected = canonical_json(
        {"messages": [{"role": role, "content": text} for *_, role, text in rows]}
    )
    assert collect_sorted(result, "part", "piece", "problems", "json") == [
        (0, 0, [], expected)
    ]


def test_results_count_towards_size_of_part_containing_their_call(spark):
    # Synthetic conversation whose tool results were all logged in the part after their calls.
    ids_by_turn = [[f"c{turn}-{n}" for n in range(4)] for turn in range(10)]
    rows = [
        asks(1, turn, *map(call, call_ids)) for turn, call_ids in enumerate(ids_by_turn)
    ]
    rows += [
        make_tool_response(1, 15, call_id)
        for call_ids in ids_by_turn
        for call_id in call_ids
    ]
    rows += [(1, 10, "user", "before"), (1, 19, "user", "after")]
    result = format_conversations(
        frame(spark, rows, TOOL_MESSAGE_SCHEMA), TOOLS, turns_per_part=10
    )
    actual = collect_sorted(result, "part", "piece", "messages", "problems")
    assert actual == [(0, 0, 20, []), (0, 1, 20, []), (0, 2, 10, []), (1, 0, 2, [])]


def test_cross_part_errors_are_reported_in_part_containing_the_call(spark):
    rows = [
        asks(1, 0, call("a")),
        make_tool_response(1, 35, "a"),
        asks(1, 10, call("a")),
    ]
    rows += [
        asks(1, 20, call("b", "a"), call("c", "b", "d")),
        *(make_tool_response(1, 0, i) for i in "bc"),
    ]
    rows += [asks(1, 30, call("d", "c"))]
    result = format_conversations(
        frame(spark, rows * 2, TOOL_MESSAGE_SCHEMA), TOOLS, turns_per_part=10
    )
    assert collect_sorted(result, "part", "messages", "tool_calls", "problems") == [
        (0, 2, 1, []),
        (1, 1, 1, ["missing_result", "repeated_call_id"]),
        (2, 3, 2, ["unknown_dependency"]),
        (3, 1, 1, ["missing_result"]),
    ]


def test_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (None, None, None, None),
        (1, None, "user", "last"),
        *[(1, 5, "user", "")] * 2,
    ]
    rows += [
        (2, 0, "user", long_text),
        asks(3, 0, None, call(None, None)),
        make_tool_response(3, 1, None),
    ]
    result = format_conversations(
        with_conflicting_columns(frame(spark, rows, TOOL_MESSAGE_SCHEMA)), TOOLS
    )
    actual = collect_sorted(result, "conv_id", "problems", "json")
    null_call_problems = "malformed_arguments missing_result orphan_result unknown_dependency unknown_tool"
    assert [problems for _, problems, _ in actual] == [
        ["missing_text", "missing_turn", "unknown_role"],
        ["missing_turn"],
        [],
        null_call_problems.split(),
    ]
    contents = [
        [message.get("content") for message in json.loads(text)["messages"]]
        for *_, text in actual
    ]
    assert contents == [[None], ["", "last"], [long_text], [None, "done"]]


def test_missing_tool_columns_and_empty_input(spark):
    result = format_conversations(
        frame(spark, [(1, 0, "user", "Hi")], BASE_MESSAGE_SCHEMA), {}
    )
    assert collect_sorted(result, "json") == [
        ('{"messages":[{"content":"Hi","role":"user"}]}',)
    ]
    assert (
        format_conversations(frame(spark, [], TOOL_MESSAGE_SCHEMA), TOOLS).collect()
        == []
    )
