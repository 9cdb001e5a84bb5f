"""Validate, serialize, fingerprint and flatten arbitrarily nested images.

Spark expressions cannot recurse, so these functions run as Arrow UDFs. An image is *valid* if it is a
JSON object with only valid values at every depth. Valid values are *equal* if their tags and payloads
match: numbers compare by value, bytes by content, sets and maps ignoring order, and lists in order.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Callable
from contextlib import suppress
from decimal import Decimal
from json.encoder import encode_basestring as quoted
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shardwake.functions.numbers import NUMBER_PATTERN
from shardwake.functions.tagged import BAD, BASE64_PATTERN, SET_TAGS, STRING_TAGS

_NUMBER = re.compile(NUMBER_PATTERN)
_PLAIN_NUMBER = re.compile(r"(?!-0\Z)-?(?:0|[1-9][0-9]*)(?:\.[0-9]*[1-9])?")
_BASE64 = re.compile(BASE64_PATTERN)
# Matches an escaped backslash or surrogate pair (group 1), or a lone surrogate, which UTF-8 cannot encode.
_SURROGATE = re.compile(
    r"(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F])|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|([\[{])|([\]}])')

_FINGERPRINTS = pa.list_(
    pa.struct(
        {"attribute": pa.string(), "tag": pa.string(), "fingerprint": pa.binary()}
    )
)
_LEAVES = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "depth": pa.int32(),
            "tag": pa.string(),
            "value_text": pa.string(),
            "n_members": pa.int32(),
        }
    )
)


def is_valid_image(image: Column) -> Column:
    """Return whether the image is valid; false for null input."""
    return _apply_image_udf(image, _is_valid_item, pa.bool_()).eqNullSafe(True)


def plain_json(image: Column) -> Column:
    """Convert an image to compact, untagged JSON with sorted keys and sets and exact numbers; null if invalid."""
    return _apply_image_udf(image, _serialize_item, pa.string())


def fingerprint(image: Column) -> Column:
    """Compute a 128-bit digest that is the same for equal images; null if the image is invalid."""
    return _apply_image_udf(image, lambda item: _fingerprint({"M": item}), pa.binary())


def attribute_fingerprints(image: Column) -> Column:
    """Fingerprint each attribute, returning ``array<struct<attribute, tag, fingerprint>>``; null if invalid."""
    return _apply_image_udf(image, _attribute_fingerprints, _FINGERPRINTS)


def leaves(image: Column) -> Column:
    """Flatten an image's lists and maps into leaves of type ``struct<path, depth, tag, value_text, n_members>``."""
    return _apply_image_udf(image, _extract_leaves, _LEAVES)


def _apply_image_udf(
    image: Column, func: Callable[[dict], Any], result_type: pa.DataType
) -> Column:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def process_batch(texts: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_constant=reject_constant, parse_int=float
        ).decode

        def process_image(text: str) -> Any:
            try:
                item = _parse_json(
                    (
                        _SURROGATE.sub(lambda match: match[1] or "?", text)
                        if "\\u" in text
                        else text
                    ),
                    decode,
                )
            except ValueError:
                return None
            return func(item) if isinstance(item, dict) else None

        return pa.array(
            [process_image(text) if text else None for text in texts.to_pylist()],
            result_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(image)


def _parse_json(text: str, decode: Callable[[str], Any]) -> Any:
    """Parse JSON of any depth. On ``RecursionError``, decode each object and array separately, innermost first."""
    with suppress(RecursionError):
        return decode(text)

    def decode_container(parts: list[str], children: list[Any]) -> Any:
        value = decode("".join(parts))
        keys = value if isinstance(value, dict) else range(len(value))
        for key, child in zip(
            [key for key in keys if value[key] == []], children, strict=True
        ):
            value[key] = child
        return value

    # One entry per open container: its text so far, with a [] placeholder per decoded child, and the child values.
    stack, offset = [(["["], [])], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if match[1]:
            stack[-1][0].append(text[offset : match.start()] + "[]")
            stack.append(([], []))
            offset = match.start()
        elif match[2]:
            parts, children = stack.pop()
            if not stack:
                raise ValueError("a bracket closes nothing")
            stack[-1][1].append(
                decode_container([*parts, text[offset : match.end()]], children)
            )
            offset = match.end()
    [(parts, children)] = stack
    [value] = decode_container([*parts, text[offset:], "]"], children)
    return value


def _payload_matches_tag(tag: str, payload: Any) -> bool:
    match tag:
        case "S":
            return isinstance(payload, str)
        case "N":
            return isinstance(payload, str) and bool(_NUMBER.fullmatch(payload))
        case "B":
            return isinstance(payload, str) and bool(_BASE64.fullmatch(payload))
        case "BOOL":
            return isinstance(payload, bool)
        case "L":
            return isinstance(payload, list)
        case "M":
            return isinstance(payload, dict)
        case "SS" | "NS" | "BS":
            return isinstance(payload, list) and all(
                _payload_matches_tag(SET_TAGS[tag], member) for member in payload
            )
    return tag == "NULL"


def _unwrap_tagged_value(value: Any) -> tuple[str, Any]:
    if isinstance(value, dict) and value:
        name = next(iter(value))
        if _payload_matches_tag(tag := name.upper(), value[name]):
            return tag, value[name]
    return BAD, None


def _is_valid_item(item: dict) -> bool:
    stack = list(item.values())
    while stack:
        tag, payload = _unwrap_tagged_value(stack.pop())
        if tag == BAD:
            return False
        if tag in ("L", "M"):
            stack.extend(payload.values() if tag == "M" else payload)
    return True


def _normalize_number(text: str) -> str:
    formatted = format(Decimal(text) or Decimal(0), "f")
    return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted


def _serialize_leaf(tag: str, payload: Any, by_meaning: bool) -> str:
    match tag:
        case "N":
            return _normalize_number(payload)
        case "NS":
            return f"[{','.join(sorted(set(map(_normalize_number, payload)), key=Decimal))}]"
        case "B" if by_meaning:
            return quoted(base64.b64decode(payload).hex())
        case "BS" if by_meaning:
            return _serialize_leaf(
                "SS", [base64.b64decode(member).hex() for member in payload], by_meaning
            )
        case "S" | "B":
            return quoted(payload)
        case "SS" | "BS":
            return f"[{','.join(map(quoted, sorted(set(payload))))}]"
        case "BOOL":
            return "true" if payload else "false"
    return "null"


def _serialize_value(value: Any, by_meaning: bool) -> str | None:
    """Serialize a value as plain JSON or, with ``by_meaning``, in canonical form. Return None if any part is invalid."""
    parts = []
    stack = [("", value, "")]
    while stack:
        prefix, value, suffix = stack.pop()
        tag, payload = _unwrap_tagged_value(value)
        if tag == BAD:
            return None
        parts.append(prefix + tag if by_meaning else prefix)
        if tag not in ("L", "M"):
            parts.append(_serialize_leaf(tag, payload, by_meaning) + suffix)
            continue
        if tag == "M":
            opening = "{"
            closing = "}"
            members = [(quoted(name) + ":", payload[name]) for name in sorted(payload)]
        else:
            opening = "["
            closing = "]"
            members = [("", member) for member in payload]
        parts.append(opening if members else opening + closing + suffix)
        member_suffix = closing + suffix
        for member_prefix, member in reversed(members):
            stack.append((member_prefix, member, member_suffix))
            member_suffix = ","
    return "".join(parts)


def _serialize_item(item: dict) -> str | None:
    """Serialize an item as plain JSON, with a fast path for the most common values: strings and normalized numbers."""
    members = []
    for name in sorted(item):
        value = item[name]
        single_entry = value if isinstance(value, dict) and len(value) == 1 else {}
        if isinstance(text := single_entry.get("S"), str):
            text = quoted(text)
        elif not (
            isinstance(text := single_entry.get("N"), str)
            and _PLAIN_NUMBER.fullmatch(text)
        ):
            text = _serialize_value(value, by_meaning=False)
        if text is None:
            return None
        members.append(f"{quoted(name)}:{text}")
    return f"{{{','.join(members)}}}"


def _fingerprint(value: Any) -> bytes | None:
    text = _serialize_value(value, by_meaning=True)
    return (
        None
        if text is None
        else hashlib.blake2b(text.encode(), digest_size=16).digest()
    )


def _attribute_fingerprints(item: dict) -> list[tuple] | None:
    fingerprints = []
    for name, value in item.items():
        if (digest := _fingerprint(value)) is None:
            return None
        fingerprints.append((name, next(iter(value)).upper(), digest))
    return fingerprints


def _extract_leaves(item: dict) -> list[tuple]:
    def escape_segment(name: str | int) -> str:
        return str(name).replace("\\", "\\\\").replace(".", "\\.")

    leaf_rows = []
    stack = [
        (escape_segment(name), 0, value)
        for name, value in item.items()
        if _unwrap_tagged_value(value)[0] in ("L", "M")
    ]
    while stack:
        path, depth, value = stack.pop()
        tag, payload = _unwrap_tagged_value(value)
        if tag in ("L", "M") and payload:
            members = payload.items() if tag == "M" else enumerate(payload)
            stack.extend(
                (f"{path}.{escape_segment(name)}", depth + 1, member)
                for name, member in members
            )
        else:
            text = (
                payload
                if tag in STRING_TAGS
                else str(payload).lower() if tag == "BOOL" else None
            )
            leaf_rows.append(
                (
                    path,
                    depth,
                    tag,
                    text,
                    len(payload) if tag in ("L", "M", *SET_TAGS) else None,
                )
            )
    return leaf_rows
