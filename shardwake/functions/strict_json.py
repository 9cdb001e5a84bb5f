"""Strict, order-preserving parsing of JSON with an unknown schema, using built-in functions.

Parsing an object as ``map<string,string>`` preserves member order and leaves nested values as JSON
text. This has two limitations: ``from_json`` ignores trailing content after the first value, and it
does not distinguish the string ``"5"`` from the number ``5``. Both are solved by inserting a space
after every quote before parsing. Outside a string the space is ignored, and inside it becomes
the first character, which serves as a string marker.

A *fragment* is a value extracted from such a document: the marker followed by the content for a string,
null for JSON null, and compact JSON text for anything else. Member names also carry the marker.

``from_json`` rejects valid JSON with more than 1,000 nesting levels, 1,000 digits or 50,000 characters in a
name, and reformats unquoted floats by converting them to double. Only those inputs fall back to
splitting by bracket depth, which is slower but has no limits and preserves every token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardwake.functions import json_lambdas

_STRING_MARKER = " "


def document(text: Column, exact: bool = False) -> Column:
    """Parse ``text`` into a map of members; null unless it contains exactly one JSON object and nothing else.

    With ``exact``, unquoted numbers are preserved verbatim.
    """
    return _apply_sql_lambda(json_lambdas.parse_document(exact), text)


def plain_document(text: Column, value_type: str) -> Column:
    """Like ``document``, but parse values as ``value_type``; also null on a type mismatch or an exceeded parser limit."""
    return _apply_sql_lambda(json_lambdas.parse_typed_document(value_type), text)


def member(members: Column, name: str) -> Column:
    """Look up a member by its exact name; null if it is absent."""
    return members[_STRING_MARKER + name]


def has_member(members: Column, name: str) -> Column:
    """Return whether the member is present, even if its value is JSON null."""
    return F.map_contains_key(members, _STRING_MARKER + name)


def unmarked(text: Column) -> Column:
    """Strip the string marker from a member name or a fragment known to be a string."""
    return F.substr(text, F.lit(2))


def is_string(fragment: Column) -> Column:
    return fragment.startswith(_STRING_MARKER)


def is_object(fragment: Column) -> Column:
    return fragment.startswith("{")


def is_array(fragment: Column) -> Column:
    return fragment.startswith("[")


def as_string(fragment: Column) -> Column:
    """Return the content of a string fragment; null for any other value."""
    return F.when(is_string(fragment), unmarked(fragment))


def as_integer(fragment: Column) -> Column:
    """Cast a number with no decimal point or exponent to ``bigint``; null on overflow or for any other value."""
    return F.when(fragment.rlike(r"\A-?[0-9]+\z"), fragment.try_cast("bigint"))


def as_object(fragment: Column, exact: bool = False) -> Column:
    """Return an object's members; null for any other value. With ``exact``, unquoted numbers are preserved verbatim."""
    return _apply_sql_lambda(json_lambdas.as_object(exact), fragment)


def as_array(fragment: Column) -> Column:
    """Return an array's elements; null for any other value."""
    return _apply_sql_lambda(json_lambdas.as_array(), fragment)


def as_flat_array(fragment: Column) -> Column:
    """Parse an array of strings more cheaply than ``as_array``; may return null if elements are deeply nested."""
    return F.from_json(
        F.when(is_array(fragment), fragment),
        "array<string>",
        json_lambdas.NO_LIMIT_OPTIONS,
    )


def as_json(fragment: Column) -> Column:
    """Convert a non-string fragment to standard JSON text by removing its string markers."""
    return F.regexp_replace(fragment, r'(?<!\\)" ', '"')


def _apply_sql_lambda(lambda_sql: str, argument: Column) -> Column:
    return F.get(F.call_function("transform", F.array(argument), F.expr(lambda_sql)), 0)
