"""Flatten JSON with an unknown schema, within a single row and without a shuffle.

A path table needs members in document order and numbers in their original notation, and Spark's
JSON readers preserve neither. This module therefore splits valid JSON text instead of parsing it.
A *cell* is the source text of one value, and the cells inside an object or array are located by
bracket matching. Use `json_values` to read members whose names and types are known in advance.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    reduce,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from forgepulse.functions.columns import let, let_sql, named_columns

PREVIEW_WIDTH = 120

# Maximum nesting depth matched by a single regex. Deeper nesting falls back to counting brackets.
_MAX_REGEX_DEPTH = 12

# Possessive quantifiers keep the regex engine from recursing on long strings.
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
STRING = f'"{_STRING_BODY}"'
LITERAL = r"[-+.\w]++"
_CONTAINER = rf'[\[{{](?:{STRING}|[^"\[\]{{}}]++|' * _MAX_REGEX_DEPTH + "(?!)"
_CONTAINER += r")*+[\]}]" * _MAX_REGEX_DEPTH
# Matches a whole key (group 1), or a string value with only its quotes captured.
_STRING_TEXT = rf'({STRING}\s*+:)|("){_STRING_BODY}(")'
# Matches the next digits outside a string, capturing everything since the last match as group 1.
_DIGITS = rf'\G((?:{STRING}|[^"\d]++)*+)\d++'


def _decode_strings_sql(strings: str) -> str:
    options = f"map('maxStringLen', '{2**31 - 1}')"
    return f"from_json(concat('[', {strings}, ']'), 'array<string>', {options})"


def _decode_string_sql(string: str) -> str:
    return rf"""if(contains({string}, '\\'), {_decode_strings_sql(string)}[0], btrim({string}, '"'))"""


def _encode_string_sql(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


# Split a container's tokens (`pieces`) at bracket depth 0, and drop the separators.
_ITEMS_BY_BRACKET_DEPTH = r"""pieces -> reduce(
    pieces,
    struct(0 AS open, 1 AS place, CAST(array() AS ARRAY<INT>) AS cuts),
    (state, piece) -> struct(
        state.open + int(piece IN ('[', '{')) - int(piece IN (']', '}')) AS open,
        state.place + 1 AS place,
        if(state.open = 0, concat(state.cuts, array(state.place)), state.cuts) AS cuts),
    state -> filter(
        zip_with(state.cuts, slice(state.cuts, 2, size(state.cuts)),
                 (first, next) -> array_join(slice(pieces, first, next - first), '')),
        item -> item NOT RLIKE r'\A[\s,:]'))
"""
_TOKENS = (
    rf"regexp_extract_all(substr(container, 2), r'{STRING}|{LITERAL}|[\s,:]++|.', 0)"
)

# The cells of an array, or the alternating keys and cells of an object.
_ITEMS = let_sql(
    rf"regexp_extract_all(substr(container, 2), r'{STRING}|{LITERAL}|{_CONTAINER}|[\[{{]', 0)",
    f"""matched -> if(array_contains(matched, '[') OR array_contains(matched, '{{'),
                      {let_sql(_TOKENS, _ITEMS_BY_BRACKET_DEPTH)}, matched)""",
)
_KEYS = f"transform(filter(items, (item, place) -> place % 2 = 0), name -> {_decode_string_sql('name')})"
_CELLS = "filter(items, (item, place) -> place % 2 = 1)"
_KEYS_AND_CELLS = f"""items -> if(startswith(container, '{{'),
    struct({_KEYS} AS key, {_CELLS} AS cell),
    struct(CAST(array() AS ARRAY<STRING>) AS key, items AS cell))
"""
_CONTENTS = f"""container -> if(startswith(container, '{{') OR startswith(container, '['),
    {let_sql(_ITEMS, _KEYS_AND_CELLS)}, NULL)
"""


def _children_sql(number_elements: bool) -> str:
    """Build a SQL lambda that maps a node to the (path, key, depth, cell) structs of its children."""
    index_segment = "concat('[', string(place), ']')" if number_elements else "'[]'"
    key_segment = "concat(if(parent.path = '', '', '.'), get(found.key, place))"
    to_nodes_sql = f"""found -> transform(found.cell, (cell, place) -> struct(
        concat(parent.path, coalesce({key_segment}, {index_segment})) AS path,
        coalesce(get(found.key, place), {index_segment}) AS key,
        parent.depth + 1 AS depth,
        cell AS cell))
    """
    return f"parent -> {let_sql(let_sql('parent.cell', _CONTENTS), to_nodes_sql)}"


class InheritedAttribute(NamedTuple):
    """A value propagated from parent to child while a document is flattened.

    `start` is the root's value, and `step(parent_value, key, path)` computes each child's value.
    """

    start: Column
    step: Callable[[Column, Column, Column], Column]


def to_cell(json_text: Column | str) -> Column:
    """Convert a whole document to a cell by trimming whitespace. The text must be valid JSON."""
    return btrim(json_text, lit(" \t\r\n"))


def skeleton(json_text: Column | str) -> Column:
    """Empty the string values and zero the digits of valid JSON, preserving its keys and types."""
    strings_emptied = regexp_replace(json_text, _STRING_TEXT, "$1$2$3")
    return regexp_replace(strings_emptied, _DIGITS, r"$1\0")


def is_container(cell: Column) -> Column:
    """Check whether the cell is a JSON object or array."""
    return cell.startswith("{") | cell.startswith("[")


def dtype(cell: Column) -> Column:
    """Return the cell's Python type name: dict, list, str, bool, NoneType, int or float."""
    return let(
        cell,
        """json -> CASE WHEN startswith(json, '"') THEN 'str'
                        WHEN startswith(json, '{') THEN 'dict'
                        WHEN startswith(json, '[') THEN 'list'
                        WHEN json IN ('true', 'false') THEN 'bool'
                        WHEN json = 'null' THEN 'NoneType'
                        WHEN json RLIKE '[.eE]' THEN 'float'
                        WHEN json IS NOT NULL THEN 'int' END""",
    )


def string_value(cell: Column) -> Column:
    """Return the decoded value of a string cell, or null for any other type."""
    return let(
        cell,
        f"""json -> if(startswith(json, '"'), {_decode_string_sql("json")}, NULL)""",
    )


def scalar_value(cell: Column) -> Column:
    """Return a scalar cell as text, or null for a container.

    Strings are decoded, numbers keep their source text, and literals become True, False or None.
    """
    return let(
        cell,
        f"""json -> CASE WHEN startswith(json, '"') THEN {_decode_string_sql("json")}
                         WHEN startswith(json, '{{') OR startswith(json, '[') THEN NULL
                         WHEN json = 'true' THEN 'True'
                         WHEN json = 'false' THEN 'False'
                         WHEN json = 'null' THEN 'None' ELSE json END""",
    )


def preview(cell: Column, width: int = PREVIEW_WIDTH) -> Column:
    """Return the first `width` characters of a scalar's value, or of a container's compact JSON."""
    prefix_sql = (
        rf"""regexp_extract(json, r'\A(?:\s*+(?:{STRING}|\S)){{0,{width}}}+', 0)"""
    )
    tokens_sql = rf"""regexp_extract_all({prefix_sql}, r'{STRING}|[^"\s]++', 0)"""
    reencode_sql = rf"token -> if(contains(token, '\\'), {_encode_string_sql(_decode_string_sql('token'))}, token)"
    compact_sql = rf"""json -> if(left(json, {width}) RLIKE r'[\s\\]',
                              array_join(transform({tokens_sql}, {reencode_sql}), ''), json)"""
    return substring(coalesce(scalar_value(cell), let(cell, compact_sql)), 1, width)


def contents(cell: Column) -> Column:
    """Return a container's children as a struct of `key` and `cell` arrays, or null for a scalar.

    `key` is empty for a JSON array.
    """
    return let(cell, _CONTENTS)


def get_child(parent: Column, key: Column | str) -> Column:
    """Look up the cell for `key` in an object's `contents`. Returns null if the key is missing."""
    return get(parent.cell, array_position(parent.key, key).cast("int") - 1)


def members(cell: Column) -> Column:
    """Return a container's children in document order, as an array of (key, cell) structs."""
    return let(
        contents(cell), lambda x: arrays_zip(*named_columns(key=x.key, cell=x.cell))
    )


def select_members(cell: Column, keys: Sequence[str]) -> Column:
    """Return the `members` of an object that are named in `keys`, in the order of `keys`."""
    unique_keys = from_json(lit(json.dumps(list(dict.fromkeys(keys)))), "array<string>")

    def select_entries(children: Column) -> Column:
        entries = transform(
            unique_keys,
            lambda key: struct(*named_columns(key=key, cell=get_child(children, key))),
        )
        return F.filter(entries, lambda entry: entry.cell.isNotNull())

    return let(contents(cell), select_entries)


def to_object_cell(entries: Column) -> Column:
    """Serialize entries to an object cell, preserving their order. This is the inverse of `members`."""
    pairs_sql = f"transform(entries, entry -> concat({_encode_string_sql('entry.key')}, ':', entry.cell))"
    return let(entries, f"entries -> concat('{{', array_join({pairs_sql}, ','), '}}')")


def nodes(
    cell: Column,
    max_depth: Column | int,
    *,
    base_path: Column | str = "",
    number_elements: bool = True,
    trail: InheritedAttribute | None = None,
) -> Column:
    """Flatten a cell to an array of its descendants in pre-order. The array is empty for a scalar.

    Each node is a struct of path, key, depth and cell, plus `trail` if one is given. Depths range
    from 0 to `max_depth`, and the query plan does not grow with `max_depth`. An array element has
    the key `[i]`, or `[]` if `number_elements` is false. Paths are not escaped, so they may not be
    unique.
    """
    if isinstance(max_depth, int) and max_depth < 0:
        raise ValueError("max_depth must not be negative")

    def get_children(parent: Column) -> Column:
        def with_trail(node: Column) -> Column:
            return node.withField(
                "trail", trail.step(parent.trail, node.key, node.path)
            )

        children = let(parent, _children_sql(number_elements))
        return transform(children, with_trail) if trail else children

    def expand_level(acc: Column, depth: Column) -> Column:
        def expand_node(node: Column) -> Column:
            should_expand = (node.depth == depth - 1) & is_container(node.cell)
            return when(
                should_expand, concat(array(node), get_children(node))
            ).otherwise(array(node))

        return flatten(transform(acc, expand_node))

    root = named_columns(path=lit(base_path), key="''", depth="-1", cell=cell)
    root = struct(*root, *(named_columns(trail=trail.start) if trail else []))
    if isinstance(max_depth, int) and max_depth == 0:
        return coalesce(get_children(root), array())
    all_nodes = reduce(sequence(lit(0), lit(max_depth)), array(root), expand_level)
    return F.filter(all_nodes, lambda node: node.depth >= 0)


def num_nodes(json_text: Column | str) -> Column:
    """Count the members and elements of valid JSON at all depths.

    Each comma and each opening bracket of a non-empty container accounts for one node.
    """
    structure = regexp_replace(json_text, STRING, "0")
    return regexp_count(structure, lit(r",|[\[{](?!\s*+[\]}])")).cast("bigint")


def extract_nested_strings(json_text: Column) -> Column:
    """Extract and decode every string value at any depth of valid JSON text, excluding keys.

    Much cheaper than `nodes` when the paths are not needed.
    """
    tokens = regexp_extract_all(json_text, lit(rf"{STRING}(?:\s*+:)?"), 0)
    values = array_join(F.filter(tokens, lambda token: ~token.endswith(":")), ",")
    return let(values, f"strings -> {_decode_strings_sql('strings')}")
