"""Strict extraction of known JSON members using Spark's variant parser.

By default that parser is lenient: it ignores text after the first value and coerces `"12"` or
`12.5` to 12. This module returns null for malformed documents and for members of the wrong type.

Each `read_` function parses its input once and returns null unless it passes `is_json`. The few
valid documents that Spark rejects, because of very long tokens, very deep nesting or duplicate
keys, fall back to `json_nodes`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, struct, transform, when

from forgepulse.functions import json_nodes
from forgepulse.functions.columns import let, let_sql, named_columns, quoted

# The only timestamp format that the API uses. Year 0 is rejected because the calendar has none.
TIMESTAMP_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Matches text made up only of RFC 8259 tokens and whitespace.
_VALID_TOKENS_PATTERN = (
    r'\A(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?|true|false|null)(?![-+.\w])"
    r"|[\[\]{}:, \t\r\n]++)*+\z"
)

# Pushdown automaton transitions: the top stack symbol and the next token map to the symbols that
# replace it. A token is a string (S), another scalar (N) or punctuation. V expects any value;
# l and L expect the start and rest of an array, and o and O those of an object.
_STATE_TRANSITIONS = """map(
    'VS', '', 'VN', '', 'V[', 'l', 'V{', 'o',
    'l]', '', 'lS', 'L', 'lN', 'L', 'l[', 'lL', 'l{', 'oL', 'L]', '', 'L,', 'VL',
    'o}', '', 'oS', ':VO', 'O}', '', 'O,', 'S:VO', 'SS', '', '::', '')"""
_IS_SINGLE_VALUE = rf"""json -> '' = reduce(
    regexp_extract_all(json, r'{json_nodes.STRING}|{json_nodes.LITERAL}|\S', 0),
    'V',
    (expected, token) -> concat(
        {_STATE_TRANSITIONS}[left(expected, 1) || CASE WHEN startswith(token, '"') THEN 'S'
                                             WHEN contains('[]{{}}:,', token) THEN token
                                             ELSE 'N' END],
        substr(expected, 2)))
"""

# Wrap the text in an array with its hash as a sentinel. A text cannot contain its own hash in
# practice, so the sentinel is the second element only if the text is exactly one value.
_SENTINEL = "hex(xxhash64(json))"
_PARSE_WITH_SENTINEL = f"""try_parse_json(concat('[', json, ',"', {_SENTINEL}, '"]'))"""

_AS_TIMESTAMP = (
    f"time -> try_cast(regexp_substr(time, r'{TIMESTAMP_FORMAT}') AS TIMESTAMP)"
)

# Maps each output column name to a member's dotted path and type. Supported types are string,
# bigint, boolean, timestamp and `digits` (an integer of any size, returned as a string).
MemberSpecs = Mapping[str, tuple[str, str]]


def is_json(text: Column) -> Column:
    """The text is exactly one complete JSON value of any size, white space aside. Never null.

    Spark's parser settles nearly all texts. What it refuses may only be beyond its limits on
    tokens and nesting, and is checked token by token.
    """
    return (
        when(
            let(
                text,
                f"json -> try_variant_get({_PARSE_WITH_SENTINEL}, '$[1]', 'string') = {_SENTINEL}",
            ),
            True,
        )
        .when(
            text.rlike(_VALID_TOKENS_PATTERN),
            let(text, _IS_SINGLE_VALUE).eqNullSafe(True),
        )
        .otherwise(False)
    )


def read_size(text: Column) -> Column:
    """Return a struct with `num_items`: the size of an object or array, or null for a scalar."""
    # Casting to boolean turns other items into nulls, which are counted without being copied.
    as_array, as_map = map(_variant_get_sql, ("array<boolean>", "map<string,boolean>"))
    size_sql = (
        f"bigint(coalesce(array_size({as_array}), array_size(map_keys({as_map}))))"
    )
    fallback_size = (
        array_size(_parse_contents(text).cell).cast("bigint").alias("num_items")
    )
    return _read(text, f"struct({size_sql} AS num_items)", struct(fallback_size))


def read_members(text: Column, **wanted: tuple[str, str]) -> Column:
    """Read the `wanted` members of an object into a struct. All fields are null for a non-object."""
    typed_sql = let_sql(
        _variant_get_sql(_build_variant_schema(path for path, _ in wanted.values())),
        _typed_struct_sql(wanted),
    )
    return _read(
        text, typed_sql, _read_members_from_cell(json_nodes.to_cell(text), wanted)
    )


def read_elements(text: Column, **wanted: tuple[str, str]) -> Column:
    """Read the `wanted` members of each element of a JSON array, as in `read_members`."""
    elements_sql = _variant_get_sql(
        f"array<{_build_variant_schema(path for path, _ in wanted.values())}>"
    )
    typed_sql = f"transform({elements_sql}, {_typed_struct_sql(wanted)})"
    all_or_null_sql = let_sql(
        typed_sql, "items -> if(exists(items, item -> item IS NULL), NULL, items)"
    )
    return _read(
        text,
        all_or_null_sql,
        transform(
            _parse_contents(text).cell, lambda x: _read_members_from_cell(x, wanted)
        ),
    )


def read_entries(text: Column, sql_type: str) -> Column:
    """Read the (key, value) entries of an object with arbitrary keys and values of type `sql_type`."""

    def cast_entry(entry: Column) -> Column:
        return struct(
            *named_columns(key=entry.key, value=_cast_cell(entry.cell, sql_type))
        )

    cast_entry_sql = f"entry -> struct(entry.key AS key, {_cast_variant_sql('entry.value', sql_type)} AS value)"
    typed_sql = f"transform(map_entries({_variant_get_sql('map<string,variant>')}), {cast_entry_sql})"
    return _read(
        text,
        typed_sql,
        transform(json_nodes.members(json_nodes.to_cell(text)), cast_entry),
    )


def read_raw_element_values(text: Column, key: str) -> Column:
    """Return the unmodified source text of member `key` for each element of a valid JSON array."""

    def get_raw_value(cell: Column) -> Column:
        return let(
            json_nodes.contents(cell),
            lambda contents: json_nodes.get_child(contents, key),
        )

    return transform(_parse_contents(text).cell, get_raw_value)


def _read(text: Column, variant_sql: str, fallback: Column) -> Column:
    """Evaluate `variant_sql`, using `fallback` for valid JSON if Spark rejects it or the result is null."""
    is_single_value = f"try_variant_get(sealed, '$[1]', 'string') = {_SENTINEL}"
    parsed_sql = let_sql(
        _PARSE_WITH_SENTINEL, f"sealed -> if({is_single_value}, {variant_sql}, NULL)"
    )
    return coalesce(let(text, f"json -> {parsed_sql}"), when(is_json(text), fallback))


def _variant_get_sql(sql_type: str) -> str:
    return f"try_variant_get(sealed, '$[0]', '{sql_type}')"


def _build_variant_schema(paths: Iterable[str]) -> str:
    """Build a nested struct schema with a variant leaf field for each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for key, _, subpath in (path.partition(".") for path in paths):
        subpaths_by_key.setdefault(key, []).extend(filter(None, [subpath]))
    fields = (
        f"{quoted(key)}:{_build_variant_schema(subpaths) if subpaths else 'variant'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{','.join(fields)}>"


def _typed_struct_sql(wanted: MemberSpecs) -> str:
    """Build a SQL lambda that casts a `_build_variant_schema` struct to typed members.

    The lambda returns null if a `digits` member could lose precision.
    """
    fields, precision_loss_checks = [], ["false"]
    for name, (path, sql_type) in wanted.items():
        variant = ".".join(["found", *map(quoted, path.split("."))])
        fields.append(f"{_cast_variant_sql(variant, sql_type)} AS {quoted(name)}")
        if sql_type == "digits":
            precision_loss_checks.append(
                f"schema_of_variant({variant}) RLIKE '^(DECIMAL|DOUBLE)'"
            )
    return f"found -> if({' OR '.join(precision_loss_checks)}, NULL, struct({', '.join(fields)}))"


def _cast_variant_sql(variant: str, sql_type: str) -> str:
    match sql_type:
        case "string" | "bigint" | "boolean":
            type_matches = f"schema_of_variant({variant}) = '{sql_type.upper()}'"
            return f"if({type_matches}, try_variant_get({variant}, '$', '{sql_type}'), NULL)"
        case "digits":
            return f"string({_cast_variant_sql(variant, 'bigint')})"
        case "timestamp":
            return let_sql(_cast_variant_sql(variant, "string"), _AS_TIMESTAMP)
    raise ValueError(f"JSON has no {sql_type}")


def _parse_contents(text: Column) -> Column:
    return json_nodes.contents(json_nodes.to_cell(text))


def _read_members_from_cell(cell: Column, wanted: MemberSpecs) -> Column:
    def read_member(contents: Column, path: str, sql_type: str) -> Column:
        key, _, subpath = path.partition(".")
        child = json_nodes.get_child(contents, key)
        if subpath:
            return let(
                json_nodes.contents(child),
                lambda child_contents: read_member(child_contents, subpath, sql_type),
            )
        return _cast_cell(child, sql_type)

    def build_struct(contents: Column) -> Column:
        return struct(
            *named_columns(
                **{name: read_member(contents, *spec) for name, spec in wanted.items()}
            )
        )

    return let(json_nodes.contents(cell), build_struct)


def _cast_cell(cell: Column, sql_type: str) -> Column:
    match sql_type:
        case "boolean":
            return let(
                cell,
                "json -> CASE json WHEN 'true' THEN true WHEN 'false' THEN false END",
            )
        case "digits":
            integer_cases = (
                r"WHEN json = '-0' THEN '0' WHEN json RLIKE r'\A-?\d++\z' THEN json"
            )
            return let(cell, f"json -> CASE {integer_cases} END")
        case "bigint":
            return _cast_cell(cell, "digits").try_cast("bigint")
        case "timestamp":
            return let(json_nodes.string_value(cell), _AS_TIMESTAMP)
    return json_nodes.string_value(cell)
