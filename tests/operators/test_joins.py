"""Test the configurable join against a nested-loop reference implementation."""

import operator
import random

import pytest

from ledgermill.operators import joins
from ledgermill.operators.frames import literal_table
from ledgermill.operators.joins import join_tables
from tests.support import assert_rows, get_query_plan

JOIN_TYPES = ["inner", "left", "right", "full", "left_semi", "left_anti"]
COMPARISON_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">=": operator.ge,
}
COLUMN_INDEX = {"key": 0, "number": 1}
EQUI_JOIN_CONDITIONS = [("key", "==", "key")]
NON_EQUI_JOIN_CONDITIONS = [("number", "<", "number"), ("key", "!=", "key")]

_rng = random.Random(3)
# Half of the parent rows have the key "hot", enough for sampling to detect the skew.
_KEYS = ["hot"] * 4 + ["a", "b", "lone", None]
PARENT = [(_rng.choice(_KEYS), _rng.choice([1, 2, 7, None])) for _ in range(4000)]
CHILD = [
    ("hot", 1),
    ("hot", 1),
    ("a", 2),
    ("b", None),
    (None, 2),
    (None, None),
    ("spare", 9),
]


@pytest.fixture
def tables(spark):
    return literal_table(spark, PARENT, "key string, number int"), literal_table(
        spark, CHILD, "key string, number int"
    )


def nested_loop_join(
    conditions: list[tuple], how: str, match: str = "all"
) -> list[tuple]:
    def evaluate_condition(parent: tuple, child: tuple, condition: tuple) -> bool:
        left = parent[COLUMN_INDEX[condition[0]]]
        op = condition[1]
        right = child[COLUMN_INDEX[condition[2]]]
        return (
            left == right
            if op == "<=>"
            else None not in (left, right) and COMPARISON_OPERATORS[op](left, right)
        )

    combine = all if match == "all" else any
    pairs = [
        (p, c)
        for p in PARENT
        for c in CHILD
        if combine(evaluate_condition(p, c, condition) for condition in conditions)
    ]
    matched_parents = {p for p, _ in pairs}
    matched_children = {c for _, c in pairs}
    if how in ("left_semi", "left_anti"):
        return [p for p in PARENT if (p in matched_parents) == (how == "left_semi")]
    rows = [p + c for p, c in pairs]
    if how in ("left", "full"):
        rows += [(*p, None, None) for p in PARENT if p not in matched_parents]
    if how in ("right", "full"):
        rows += [(None, None, *c) for c in CHILD if c not in matched_children]
    return rows


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    ("conditions", "match"),
    [
        ([("key", "<=>", "key"), ("number", ">=", "number")], "all"),
        ([("key", "==", "key"), ("number", "==", "number")], "any"),
    ],
)
def test_shuffle_join_matches_reference(tables, as_if_large, conditions, match, how):
    assert_rows(
        join_tables(*tables, conditions, how, match=match),
        nested_loop_join(conditions, how, match),
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_child_hint_preserves_results(tables, as_if_large, how):
    assert_rows(
        join_tables(*tables, EQUI_JOIN_CONDITIONS, how, small_child=True),
        nested_loop_join(EQUI_JOIN_CONDITIONS, how),
    )


@pytest.mark.parametrize("how", ["inner", "full"])
def test_non_equi_join_requires_all_pairs_flag(tables, how):
    with pytest.raises(ValueError, match="all_pairs"):
        join_tables(*tables, NON_EQUI_JOIN_CONDITIONS, how)
    assert_rows(
        join_tables(*tables, NON_EQUI_JOIN_CONDITIONS, how, all_pairs=True),
        nested_loop_join(NON_EQUI_JOIN_CONDITIONS, how),
    )


@pytest.mark.parametrize("how", ["left_semi", "full"])
def test_non_equi_join_behaves_the_same_without_broadcast(
    tables, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_MEASURED_BROADCAST_BYTES", 10)
    with pytest.raises(ValueError, match="all_pairs"):
        join_tables(*tables, NON_EQUI_JOIN_CONDITIONS, how)
    joined_df = join_tables(*tables, NON_EQUI_JOIN_CONDITIONS, how, all_pairs=True)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows(joined_df, nested_loop_join(NON_EQUI_JOIN_CONDITIONS, how))


def test_small_child_hint_broadcasts_only_within_size_limit(
    tables, as_if_large, monkeypatch
):
    assert "Broadcast" in get_query_plan(
        join_tables(*tables, EQUI_JOIN_CONDITIONS, small_child=True)
    )
    monkeypatch.setattr(joins, "MAX_MEASURED_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_query_plan(
        join_tables(*tables, EQUI_JOIN_CONDITIONS, small_child=True)
    )


@pytest.mark.parametrize(
    ("parent_columns", "child_columns", "expected"),
    [
        (["*"], ["*"], ["key", "number", "key_child", "number_child"]),
        (["*"], ["number"], ["key", "number", "number_child"]),
        (["number"], ["*"], ["number", "key", "number_child"]),
        (["key"], ["number"], ["key", "number"]),
        (["*"], [], ["key", "number"]),
    ],
)
def test_selected_columns_get_unique_names(
    tables, parent_columns, child_columns, expected
):
    joined_df = join_tables(
        *tables,
        EQUI_JOIN_CONDITIONS,
        "leftOuter",
        parent_columns=parent_columns,
        child_columns=child_columns
    )
    assert joined_df.columns == expected


def test_condition_without_operator_is_skipped(tables):
    conditions = [
        ("number", "", "number"),
        *EQUI_JOIN_CONDITIONS,
        ("number", None, "number"),
    ]
    assert_rows(
        join_tables(*tables, conditions),
        nested_loop_join(EQUI_JOIN_CONDITIONS, "inner"),
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"conditions": [("key", "", "key")]}, "at least one condition"),
        ({"conditions": [("key", "LIKE", "key")]}, "unknown operator 'LIKE'"),
        (
            {"conditions": [("key", "==", "absent")]},
            "child table has no column 'absent'",
        ),
        (
            {"conditions": EQUI_JOIN_CONDITIONS, "how": "cross"},
            "unknown join type 'cross'",
        ),
        ({"conditions": EQUI_JOIN_CONDITIONS, "match": "some"}, "'all' or 'any'"),
        (
            {
                "conditions": EQUI_JOIN_CONDITIONS,
                "how": "left_anti",
                "child_columns": ["number"],
            },
            "can't return child columns",
        ),
    ],
)
def test_rejects_invalid_join_arguments(tables, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        join_tables(*tables, **arguments)
