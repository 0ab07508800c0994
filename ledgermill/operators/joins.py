"""Declarative joins, configured by join type, conditions and the columns to select from each side."""

import operator
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from ledgermill.functions.columns import all_of, as_column
from ledgermill.operators.frames import stack
from ledgermill.operators.sizing import is_broadcastable, measure_size_bytes
from ledgermill.operators.skew import JoinSide, find_hot_keys, salted_join, skew_join

# Maximum measured size for broadcasting a table that Spark estimates to be too large.
MAX_MEASURED_BROADCAST_BYTES = 64 * 1024 * 1024

ALL_COLUMNS = ("*",)

_COMPARISONS = {
    "==": operator.eq,
    "=": operator.eq,
    "<=>": lambda left, right: left.eqNullSafe(right),
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_EQUALITIES = ("==", "=", "<=>")

# Spark's join type aliases, in lower case and without underscores.
_JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "full": "full",
    "fullouter": "full",
    "outer": "full",
    "semi": "left_semi",
    "leftsemi": "left_semi",
    "anti": "left_anti",
    "leftanti": "left_anti",
}


class JoinCondition(NamedTuple):
    """The predicate ``parent_column <operator> child_column``. A condition without an operator is ignored."""

    parent_column: str
    operator: str | None
    child_column: str


def join_tables(
    parent_df: DataFrame,
    child_df: DataFrame,
    conditions: Iterable[JoinCondition | tuple[str, str | None, str]],
    how: str = "inner",
    *,
    match: Literal["all", "any"] = "all",
    parent_columns: Sequence[str] = ALL_COLUMNS,
    child_columns: Sequence[str] | None = None,
    small_child: bool = False,
    all_pairs: bool = False,
) -> DataFrame:
    """Join ``child_df`` to ``parent_df`` and return the selected columns from both.

    Hot keys are salted as in `skew_join`. With ``match="any"`` each condition runs as a separate join,
    because Spark would execute an OR of equalities by comparing every pair of rows.

    Args:
        conditions: triples of parent column, operator and child column. The operators are ``==``,
            ``!=``, ``<``, ``<=``, ``>``, ``>=`` and ``<=>`` (null-safe equality).
        how: ``inner``, ``left``, ``right``, ``full``, ``left_semi`` or ``left_anti``.
        match: whether a row pair must satisfy all conditions or at least one.
        parent_columns: the parent columns to return, or ``["*"]`` for all.
        child_columns: the child columns to return. Defaults to all, or none for a semi or anti join.
            Conflicting names get the suffix ``_child``.
        small_child: measure the child and broadcast it if it is small, even if Spark estimates it
            to be too large. This never changes the result.
        all_pairs: allow a non-equi join, which has no key to partition by and compares every pair of rows.
            This is slow unless one table is small.

    Raises:
        ValueError: if the join specification is invalid, or ``all_pairs`` is required but not set.
    """
    join_type = _JOIN_TYPES.get(how.lower().replace("_", ""))
    if join_type is None:
        raise ValueError(f"unknown join type {how!r}")
    is_semi_or_anti = join_type in ("left_semi", "left_anti")
    if is_semi_or_anti and child_columns:
        raise ValueError(f"a {join_type} join can't return child columns")
    if child_columns is None:
        child_columns = () if is_semi_or_anti else ALL_COLUMNS

    parents = _AliasedTable(parent_df, "parent")
    children = _AliasedTable(child_df, "child", marked_small=small_child)
    rules = [
        _JoinRule(group, parents, children)
        for group in _condition_groups(conditions, match)
    ]
    if not all_pairs and not all(rule.has_equality for rule in rules):
        raise ValueError(
            "a join without an equality compares every pair of rows; ask for that with all_pairs=True"
        )
    projection = _output_columns(
        parents.chosen(parent_columns), children.chosen(child_columns)
    )
    return _join_by_rules(parents, children, rules, join_type).select(*projection)


def _condition_groups(
    conditions: Iterable[tuple], match: str
) -> list[list[JoinCondition]]:
    """Validate and group the active conditions, to be combined with AND within groups and OR between them."""
    if match not in ("all", "any"):
        raise ValueError(f"match must be 'all' or 'any', not {match!r}")
    active = [
        condition
        for condition in map(JoinCondition._make, conditions)
        if condition.operator
    ]
    if not active:
        raise ValueError("a join needs at least one condition with an operator")
    for condition in active:
        if condition.operator not in _COMPARISONS:
            raise ValueError(
                f"unknown operator {condition.operator!r}; choose from {' '.join(_COMPARISONS)}"
            )
    return [active] if match == "all" else [[condition] for condition in active]


def _output_columns(
    parent_aliases: dict[str, str], child_aliases: dict[str, str]
) -> list[Column]:
    aliases = dict(parent_aliases)
    for name, internal_name in child_aliases.items():
        while name.lower() in map(str.lower, aliases):
            name += "_child"
        aliases[name] = internal_name
    return [col(internal_name).alias(name) for name, internal_name in aliases.items()]


class _AliasedTable:
    """One side of a join, with its columns aliased to avoid name collisions with the other side."""

    def __init__(self, df: DataFrame, role: str, marked_small: bool = False):
        self.role = role
        self._marked_small = marked_small
        self._names = {
            name: f"{role}_{position}" for position, name in enumerate(df.columns)
        }
        self.rows = df.select(
            *(
                as_column(name).alias(internal_name)
                for name, internal_name in self._names.items()
            )
        )

    def internal(self, name: str) -> str:
        if name not in self._names:
            raise ValueError(f"the {self.role} table has no column {name!r}")
        return self._names[name]

    def chosen(self, names: Sequence[str]) -> dict[str, str]:
        return (
            dict(self._names)
            if tuple(names) == ALL_COLUMNS
            else {name: self.internal(name) for name in names}
        )

    @cached_property
    def fits_broadcast(self) -> bool:
        return (
            is_broadcastable(self.rows)
            or measure_size_bytes(self.rows) <= MAX_MEASURED_BROADCAST_BYTES
        )

    @cached_property
    def prefers_broadcast(self) -> bool:
        return (
            self.fits_broadcast if self._marked_small else is_broadcastable(self.rows)
        )


class _JoinRule:
    """A conjunction of join conditions, and the equi-join keys among them that can be used for partitioning."""

    def __init__(
        self,
        conditions: Sequence[JoinCondition],
        parents: _AliasedTable,
        children: _AliasedTable,
    ):
        predicates = [
            (parents.internal(p), op, children.internal(c)) for p, op, c in conditions
        ]
        dtypes = dict(parents.rows.dtypes + children.rows.dtypes)
        equalities = [(p, c) for p, op, c in predicates if op in _EQUALITIES]
        same_type_keys = [(p, c) for p, c in equalities if dtypes[p] == dtypes[c]]
        self.holds = all_of(_COMPARISONS[op](col(p), col(c)) for p, op, c in predicates)
        self.has_equality = bool(equalities)
        self._keys = {
            parents: [p for p, _ in same_type_keys],
            children: [c for _, c in same_type_keys],
        }
        self._compared = {
            parents: {p for p, _, _ in predicates},
            children: {c for _, _, c in predicates},
        }

    def join(
        self, rows: DataFrame, base: _AliasedTable, other: _AliasedTable, how: str
    ) -> DataFrame:
        """Join ``rows``, which is all or a subset of ``base``, to ``other``."""
        condition_columns = sorted(self._compared[other])
        is_semi_or_anti = how in ("left_semi", "left_anti")
        right_df = (
            other.rows.select(*condition_columns).distinct()
            if is_semi_or_anti
            else other.rows
        )
        if other.prefers_broadcast or (not self.has_equality and other.fits_broadcast):
            return rows.join(broadcast(right_df), self.holds, how)
        if not self.has_equality:
            return self._join_all_pairs(rows, base, other, how)
        left_keys = self._keys[base]
        right_keys = self._keys[other]
        left = JoinSide(
            rows, left_keys, find_hot_keys(base.rows, left_keys) if left_keys else {}
        )
        right = JoinSide(
            right_df,
            right_keys,
            (
                find_hot_keys(right_df, right_keys)
                if left_keys and not is_semi_or_anti
                else {}
            ),
        )
        return salted_join(left, right, self.holds, how, condition_columns)

    def _join_all_pairs(
        self, rows: DataFrame, base: _AliasedTable, other: _AliasedTable, how: str
    ) -> DataFrame:
        """Run a non-equi join. Spark plans Cartesian products only for inner joins and would otherwise broadcast ``other``."""
        strategy = "broadcast" if base.fits_broadcast else "shuffle_replicate_nl"
        if how == "inner":
            return rows.hint(strategy).join(other.rows, self.holds)
        if how == "left":
            return stack(
                self._join_all_pairs(rows, base, other, join_type)
                for join_type in ("inner", "left_anti")
            )
        condition_columns = sorted(self._compared[base])
        matched_df = self._join_all_pairs(
            rows.select(*condition_columns).distinct(), base, other, "inner"
        )
        return skew_join(rows, matched_df, condition_columns, how, null_safe=True)


def _join_by_rules(
    base: _AliasedTable, other: _AliasedTable, rules: Sequence[_JoinRule], how: str
) -> DataFrame:
    """Compose the requested join from the four join types that `salted_join` supports."""
    if how == "right":
        return _join_by_rules(other, base, rules, "left")
    if how == "full":
        return stack(
            [
                _join_by_rules(base, other, rules, "left"),
                _join_by_rules(other, base, rules, "left_anti"),
            ]
        )
    if len(rules) == 1:
        return rules[0].join(base.rows, base, other, how)
    if how == "left":
        return stack(
            [
                _join_by_rules(base, other, rules, "inner"),
                _join_by_rules(base, other, rules, "left_anti"),
            ]
        )

    # Attribute each row or row pair to the first rule it matches to avoid duplicates.
    *previous_rules, last_rule = rules
    partial_df = _join_by_rules(base, other, previous_rules, how)
    if how == "left_anti":
        return last_rule.join(partial_df, base, other, how)
    if how == "left_semi":
        return stack(
            [
                partial_df,
                last_rule.join(
                    _join_by_rules(base, other, previous_rules, "left_anti"),
                    base,
                    other,
                    how,
                ),
            ]
        )
    is_new_match = all_of(~rule.holds.eqNullSafe(True) for rule in previous_rules)
    return stack(
        [partial_df, last_rule.join(base.rows, base, other, how).filter(is_new_match)]
    )
