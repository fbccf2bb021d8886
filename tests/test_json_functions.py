"""Tests for strict JSON parsing and flattening. The malformed inputs are synthetic and intentional."""

import json
from random import Random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, raise_error
from forgepulse.crawl.profile import profile_payload_schemas
from forgepulse.functions import json_nodes
from forgepulse.functions.json_values import (
    is_json,
    read_elements,
    read_entries,
    read_members,
    read_size,
)
from tests import slow_crawl
from tests.support import parse_utc, make_df, collect_rows
from tests.tricky_data import MALFORMED_BODIES, JSON_SCALARS

OVERSIZED_NUMBER = "7" * 1001

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
    max_leaves=25,
)


def make_text_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


def evaluate(spark, column_fn, values):
    result_df = (
        make_text_df(spark, values)
        .orderBy("id")
        .select(column_fn(F.col("text")).alias("result"))
    )
    return [row["result"] for row in collect_rows(result_df)]


def test_valid_json_requires_exactly_one_complete_value(spark):
    valid = [*JSON_SCALARS, " \t\r\n[]\n", '{"a": {"a": 1}}']
    invalid = [
        *MALFORMED_BODIES,
        "01",
        "1 2",
        '1,"x"]',
        "tru",
        '"a\tb"',
        "﻿{}",
        "[1]\x00",
        "// c\n1",
    ]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert evaluate(spark, is_json, valid + invalid) == expected
    parsed = evaluate(
        spark, lambda text: read_members(text, a=("a", "bigint")), valid + invalid
    )
    assert [members is not None for members in parsed] == expected


@pytest.mark.parametrize(
    ("sql_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"-0": 0, str(-(2**63)): -(2**63)},
            ['"1"', "1.0", "1e2", str(2**63), "true"],
        ),
        (
            "digits",
            {"-0": "0", "9" * 25: "9" * 25, "9" * 50: "9" * 50},
            ['"1"', "1.0", "1e2"],
        ),
        ("boolean", {"false": False}, ['"true"', "1", "null", "[true]"]),
        ("string", {'" \\u0041 "': " A ", '""': ""}, ["1", "null", "{}", "true"]),
        (
            "timestamp",
            {'"2024-02-29T23:59:59Z"': parse_utc("2024-02-29T23:59:59")},
            [
                '"2026-02-29T00:00:00Z"',
                '"2026-01-01T00:00:60Z"',
                '"2026-01-01T00:00:00+00:00"',
                '"2026-01-01T00:00:00Z\\n"',
                '"2026-1-1T00:00:00Z"',
                '"0000-01-01T00:00:00Z"',
                "1767225600",
            ],
        ),
    ],
)
def test_read_members_does_not_coerce_types(spark, sql_type, accepted, refused):
    documents = [
        f'{{"a": {{"B": {sibling_value}, "b": {value}}}}}'
        for sibling_value in ("1", OVERSIZED_NUMBER)
        for value in [*accepted, *refused]
    ]
    actual = evaluate(
        spark, lambda text: read_members(text, b=("a.b", sql_type)).b, documents
    )
    assert actual == [*accepted.values(), *[None] * len(refused)] * 2


@pytest.mark.parametrize(
    "number", ["1.5", OVERSIZED_NUMBER], ids=["ordinary", "beyond limits"]
)
def test_fallback_parsing_runs_only_when_parser_limits_are_exceeded(
    spark, monkeypatch, number
):
    original_contents = json_nodes.contents
    if number != OVERSIZED_NUMBER:
        error_expr = raise_error("cut").cast("string")
        monkeypatch.setattr(
            json_nodes,
            "contents",
            lambda col: original_contents(concat(col, error_expr)),
        )
    array_json = f'[{{"n": 1}}, {number}, {{"n": "1"}}, null]'
    object_json = f'{{"a": 2, "b": {number}}}'
    sizes = evaluate(spark, read_size, [array_json, object_json, number, "[]"])
    assert [size["num_items"] for size in sizes] == [4, 2, None, 0]
    elements = evaluate(
        spark, lambda text: read_elements(text, n=("n", "bigint")).n, [array_json]
    )
    assert elements == [[1, None, None, None]]
    entries = evaluate(spark, lambda text: read_entries(text, "bigint"), [object_json])
    assert entries == [[{"key": "a", "value": 2}, {"key": "b", "value": None}]]
    members = evaluate(
        spark,
        lambda text: read_members(text, a=("a", "digits")).a,
        [object_json, array_json],
    )
    assert members == ["2", None]


def test_is_json_matches_reference_when_parser_limits_are_exceeded(spark):
    rng = Random(1)
    tokens = [
        "[",
        "]",
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        '"a"',
        '"a":',
        "1",
        "-",
        ".5",
        "null",
        " ",
    ]
    candidates = [
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)
    ]
    candidates = [f"[{'7' * 1001},{text}]" for text in candidates]
    assert evaluate(spark, is_json, candidates) == list(
        map(slow_crawl.is_valid, candidates)
    )


def test_schema_profiling_handles_deeply_nested_payloads(spark):
    event = {
        "event_id": "1",
        "type": "Deep",
        "payload": '{"a":' * 40 + "1.5" + "}" * 40,
    }
    rows = collect_rows(profile_payload_schemas(make_df(spark, "repo_events", [event])))
    assert len(rows) == 40
    assert [row["path_pattern"] for row in rows if row["dtype"] == "float"] == [
        ".".join("a" * 40)
    ]
