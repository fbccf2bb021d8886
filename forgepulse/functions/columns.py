"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, call_function, expr


def named_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression to its keyword, for `select` and `agg`. Strings are parsed as SQL."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def let(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Return `body(value)`, evaluating `value` once per row no matter how often `body` references it.

    A string `body` is parsed as a SQL lambda function.
    """
    # Aggregating an empty array passes the initial value straight to the finish function.
    # `transform` could bind it too, but would copy the result.
    if isinstance(body, str):
        noop_merge = expr("(bound, _) -> bound")
        return call_function("aggregate", array(), value, noop_merge, expr(body))
    return aggregate(array(), value, lambda acc, _: acc, body)


def let_sql(value: str, body: str) -> str:
    """Return the SQL equivalent of `let`. Large expressions are much faster to build as strings."""
    return f"reduce(array(), {value}, (bound, _) -> bound, {body})"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark accepts any characters in it."""
    return "`" + name.replace("`", "``") + "`"
