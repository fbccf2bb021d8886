"""User-defined retention rules for collected JSON."""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, struct, when

from forgepulse.functions.columns import named_columns

ACTIONS = ("keep", "aggregate", "drop")
IDENTIFIER_GROUP = "identifier"


@dataclass(frozen=True)
class Rule:
    """Assigns a JSON member to `group` on an exact match of its key, key suffix or full pattern.

    A pattern is a path with `[]` for every list index, such as `[].payload.issue.body`.
    """

    action: str
    group: str
    keys: Sequence[str] = ()
    key_endings: Sequence[str] = ()
    patterns: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, not {self.action!r}")
        if any(
            isinstance(values, str)
            for values in (self.keys, self.key_endings, self.patterns)
        ):
            raise ValueError("keys, key_endings and patterns must be lists")

    def matches(self, key: Column, pattern: Column) -> Column:
        """Return whether the rule applies to a member."""
        exact_matches = [key.isin(*self.keys), pattern.isin(*self.patterns)]
        return reduce(or_, [*exact_matches, *map(key.endswith, self.key_endings)])


def match_first_rule(rules: Sequence[Rule], key: Column, pattern: Column) -> Column:
    """Return the (group, action) struct of the first matching rule, or null if none matches."""

    def evaluate_rule(rule: Rule) -> Column:
        labels = named_columns(group=lit(rule.group), action=lit(rule.action))
        return when(rule.matches(key, pattern), struct(*labels))

    no_match = expr("CAST(NULL AS STRUCT<group: STRING, action: STRING>)")
    return coalesce(*map(evaluate_rule, rules), no_match)


def make_drop_reason_fn(rules: Sequence[Rule]) -> Callable[[str, str], str | None]:
    """Build an executor-side function that maps a key and pattern to a drop reason.

    The reason is the group of the first matching rule if its action is `drop`, otherwise None.
    """
    rule_tuples = [astuple(rule) for rule in rules]

    def get_drop_reason(key: str, pattern: str) -> str | None:
        for action, group, keys, key_endings, patterns in rule_tuples:
            if key in keys or pattern in patterns or key.endswith(tuple(key_endings)):
                return group if action == "drop" else None
        return None

    return get_drop_reason


def add_identifier_keys(rules: Sequence[Rule], keys: Sequence[str]) -> list[Rule]:
    """Add `keys` to every `identifier` rule, appending a final drop rule if there is none."""
    if all(rule.group != IDENTIFIER_GROUP for rule in rules):
        rules = [*rules, Rule("drop", IDENTIFIER_GROUP)]
    return [
        (
            replace(rule, keys=(*rule.keys, *keys))
            if rule.group == IDENTIFIER_GROUP
            else rule
        )
        for rule in rules
    ]


def path_to_pattern(path: Column) -> Column:
    """Convert a path from the path table to a pattern by replacing list indexes with `[]`."""
    return regexp_replace(path, r"\[[0-9]+\]", "[]")
