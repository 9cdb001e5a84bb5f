"""SQL lambda strings that implement the parsing steps of ``strict_json``.

Decoding a typed item uses them dozens of times. Each takes one call to build as SQL, versus hundreds with Columns.
Lambda nesting is kept to a minimum because Spark's analyzer needs extra passes for every level.
"""

from __future__ import annotations

_STRICT_OPTIONS_SQL = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
NO_LIMIT_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_NO_LIMIT_OPTIONS_SQL = ", ".join(
    f"'{name}', '{value}'" for name, value in NO_LIMIT_OPTIONS.items()
)
# Inputs shorter than this cannot hit any ``from_json`` limit.
_LONG_TEXT_BYTES = 1000

_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\[/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UNQUOTED_FLOAT = r"[:,\[]\s*+-?[0-9]++[.eE]"
_TOKEN = r'"[^"]*+"|[\[\]{},:]|[^"\[\]{},:]++'

# Rewrite escaped backslashes and quotes as Unicode escapes first, so every remaining quote is a string delimiter.
_NORMALIZED_ESCAPES_SQL = (
    r"""replace(replace(text, r'\\', r'\u005c'), r'\"', r'\u0022')"""
)
_MARKED_TEXT_SQL = f"""replace(IF(contains(text, chr(92)), {_NORMALIZED_ESCAPES_SQL}, text), '"', '" ')"""

# The text since the last top-level separator, with whitespace between tokens removed.
_SLICE_SQL = r"""regexp_replace(substr(marked, so_far.start, so_far.place - so_far.start), r'("[^"]*+")|\s++', '$1')"""
_DECODED_STRING_SQL = f"get(from_json(concat('[', {_SLICE_SQL}, ']'), 'array<string>', map({_NO_LIMIT_OPTIONS_SQL})), 0)"
_FRAGMENT_SQL = f"""CASE WHEN startswith({_SLICE_SQL}, '"') THEN {_DECODED_STRING_SQL} WHEN {_SLICE_SQL} <> 'null' THEN {_SLICE_SQL} END"""


def parse_document(exact: bool) -> str:
    """Build a SQL lambda that parses text containing exactly one JSON object into a map of its members."""
    # Skipped members are not subject to the depth limit, and emptying the valid strings avoids the name length limit.
    skeleton = _wrap_with_sentinel(
        f"""regexp_replace(marked, r'{_VALID_STRING}', '""')"""
    )
    validated = f"from_json({skeleton}, 'array<struct<end: map<string,string>>>', map({_STRICT_OPTIONS_SQL}, {_NO_LIMIT_OPTIONS_SQL}))"
    is_object = rf"marked RLIKE r'\A\s*\{{' AND get({validated}, 1).end IS NOT NULL"
    members = _with_split_fallback(
        _parse_marked_document("marked", "string"),
        _when(is_object, _split_top_level(as_map=True)),
        exact,
    )
    return f"text -> {_let('marked', _MARKED_TEXT_SQL, members)}"


def parse_typed_document(value_type: str) -> str:
    """Like ``parse_document``, but use only ``from_json`` and parse the values as ``value_type``."""
    return f"text -> {_parse_marked_document(_MARKED_TEXT_SQL, value_type)}"


def as_object(exact: bool) -> str:
    """Build a SQL lambda that parses an object fragment into a map of its members."""
    members = _with_split_fallback(
        "from_json(marked, 'map<string,string>')", _split_top_level(as_map=True), exact
    )
    return "marked -> " + _when("startswith(marked, '{')", members)


def as_array() -> str:
    """Build a SQL lambda that parses an array fragment into its elements."""
    elements = _with_split_fallback(
        "from_json(marked, 'array<string>')",
        _split_top_level(as_map=False),
        exact=False,
    )
    return "marked -> " + _when("startswith(marked, '[')", elements)


def _parse_marked_document(marked_sql: str, value_type: str) -> str:
    parsed = f"from_json({_wrap_with_sentinel(marked_sql)}, 'array<map<string,{value_type}>>', map({_STRICT_OPTIONS_SQL}))"
    return _let(
        "pair", parsed, _when("map_contains_key(get(pair, 1), 'end')", "get(pair, 0)")
    )


def _wrap_with_sentinel(marked_sql: str) -> str:
    """Build SQL that wraps the marked text in a JSON array, followed by a sentinel object.

    The sentinel has an unmarked key, which marked text cannot contain. Finding it as the second element therefore
    proves that there is no trailing content after the first.
    """
    return f"""concat('[', {marked_sql}, ',{{"end":{{}}}}]')"""


def _with_split_fallback(parse_sql: str, split_sql: str, exact: bool) -> str:
    is_inexact = f"marked RLIKE r'{_UNQUOTED_FLOAT}'" if exact else "false"
    may_need_split = f"{is_inexact} OR octet_length(marked) > {_LONG_TEXT_BYTES}"
    return f"coalesce({_when(f'NOT {is_inexact}', parse_sql)}, {_when(may_need_split, split_sql)})"


def _split_top_level(as_map: bool) -> str:
    """Build SQL that splits a valid object into members, or a valid array into elements, by tracking bracket depth.

    ``names`` and ``fragments`` are appended to at depth-1 separators. For duplicate keys, the first member is kept.
    """
    has_pending_value = (
        "size(so_far.names) > size(so_far.fragments)"
        if as_map
        else f"{_SLICE_SQL} <> ''"
    )
    return f"""
        aggregate(
            regexp_extract_all(marked, r'{_TOKEN}', 0),
            cast(struct(0, 1, 1, array(), array()) AS struct<
                depth: int, start: int, place: int, names: array<string>, fragments: array<string>>),
            (so_far, token) -> named_struct(
                'depth', so_far.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
                'start', IF(so_far.depth <= int(token IN (',', ':')), so_far.place + length(token), so_far.start),
                'place', so_far.place + length(token),
                'names', IF(
                    so_far.depth = 1 AND token = ':', array_union(so_far.names, array({_DECODED_STRING_SQL})), so_far.names),
                'fragments', IF(
                    so_far.depth = 1 AND token IN (',', ']', '}}') AND {has_pending_value},
                    concat(so_far.fragments, array({_FRAGMENT_SQL})),
                    so_far.fragments)),
            found -> {"map_from_arrays(found.names, found.fragments)" if as_map else "found.fragments"})
    """


def _when(condition: str, value: str) -> str:
    return f"CASE WHEN {condition} THEN {value} END"


def _let(name: str, value: str, body: str) -> str:
    return f"get(transform(array({value}), {name} -> {body}), 0)"
