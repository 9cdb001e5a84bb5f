"""Parse and validate type-tagged values one nesting level at a time, using built-in functions.

An *image* is JSON text such as ``{"qty":{"N":"4"}}``. A value's *tag* is the name of its first
member, in upper case, and its *payload* is that member's value. The value is *valid* if the payload
has the format that the tag requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardwake.functions import numbers, strict_json
from shardwake.functions.binding import let

# Tags with a string payload, which are also the allowed key types, and their corresponding set tags.
STRING_TAGS = ("S", "N", "B")
SET_TAGS = {"SS": "S", "NS": "N", "BS": "B"}
BAD = "BAD"
BASE64_PATTERN = "(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

# Keys in the service's output format: one or two valid values, numbers as integers, no whitespace or escapes.
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_PLAIN_ATTRIBUTE = (
    rf'"{_PLAIN_TEXT}":\{{"(?:S":"{_PLAIN_TEXT}|N":"[0-9]++|B":"{BASE64_PATTERN})"\}}'
)
_PLAIN_KEYS = rf"\A\{{{_PLAIN_ATTRIBUTE}(?:,{_PLAIN_ATTRIBUTE})?\}}\z"


def parse_image(image: Column) -> Column:
    """Parse an image into a map of tagged values; null if it is not a JSON object."""
    # Parse both levels in one pass, and fall back to parsing each attribute separately only if that fails.
    return F.coalesce(
        strict_json.plain_document(image, "map<string,string>"),
        _parse_member_values(strict_json.document(image)),
    )


def parse_map_payload(payload: Column) -> Column:
    """Parse an ``M`` payload into the same structure that ``parse_image`` returns."""
    return _parse_member_values(strict_json.as_object(payload))


def parse_list_payload(payload: Column) -> Column:
    """Parse an ``L`` payload into an array of tagged values."""
    return F.transform(
        strict_json.as_array(payload), lambda element: strict_json.as_object(element)
    )


def attribute_count(image: Column) -> Column:
    """Count the top-level attributes, valid or not; null if the text is not a JSON object."""
    return F.array_size(F.map_keys(strict_json.document(image)))


def get_tag(value: Column) -> Column:
    """Return a value's tag without validating it; null if the value has no members."""
    return F.upper(strict_json.unmarked(F.get(F.map_keys(value), 0)))


def get_payload(value: Column) -> Column:
    """Return a value's payload as a JSON fragment."""
    return F.get(F.map_values(value), 0)


def payload_text(payload: Column) -> Column:
    """Return the content of a string payload, or the JSON text of any other payload."""
    return F.coalesce(strict_json.as_string(payload), strict_json.as_json(payload))


def payload_matches_tag(tag: str, payload: Column) -> Column:
    """Return whether the payload has the format that ``tag`` requires; may return null instead of false."""
    text = strict_json.unmarked(payload)
    match tag:
        case "S":
            return strict_json.is_string(payload)
        case "N":
            return strict_json.is_string(payload) & numbers.is_number(text)
        case "B":
            return strict_json.is_string(payload) & text.rlike(rf"\A{BASE64_PATTERN}\z")
        case "BOOL":
            return payload.isin("true", "false")
        case "NULL":
            return F.lit(True)
        case "L":
            return strict_json.is_array(payload)
        case "M":
            return strict_json.is_object(payload)
    return F.forall(
        strict_json.as_flat_array(payload),
        lambda member: payload_matches_tag(SET_TAGS[tag], member),
    )


def is_valid_value(tag: Column, payload: Column, among: tuple[str, ...] = ()) -> Column:
    """Return whether a value is valid and, if ``among`` is given, has one of those tags."""
    is_valid = F.lit(False)
    for tag_name in among or ("M", "L", *SET_TAGS, "NULL", "BOOL", *STRING_TAGS):
        is_valid = F.when(
            tag == tag_name, payload_matches_tag(tag_name, payload)
        ).otherwise(is_valid)
    return is_valid.eqNullSafe(True)


def matches_valid_image_pattern(image: Column, max_depth: int = 2) -> Column:
    """Validate an image with a single regex. False is inconclusive: the image must then be parsed.

    The regex covers the service's output format, with no escapes and lists and maps nested up to ``max_depth``.
    """

    def comma_separated(pattern: str) -> str:
        return rf"(?:{pattern}(?:, ?+(?![\]}}])|(?=[\]}}])))*+"

    string_patterns = {
        "S": f'"{_PLAIN_TEXT}"',
        "N": f'"{numbers.NUMBER_PATTERN}"',
        "B": f'"{BASE64_PATTERN}"',
    }
    set_patterns = {
        tag: rf"\[{comma_separated(string_patterns[member_tag])}\]"
        for tag, member_tag in SET_TAGS.items()
    }
    payload_patterns = (
        string_patterns | {"BOOL": "(?:true|false)", "NULL": "true"} | set_patterns
    )
    for _ in range(max_depth + 1):
        value = (
            r'\{"(?:'
            + "|".join(
                f'{tag}": ?+{pattern}' for tag, pattern in payload_patterns.items()
            )
            + r")\}"
        )
        payload_patterns |= {
            "M": r"\{" + comma_separated(f"{string_patterns['S']}: ?+{value}") + r"\}",
            "L": rf"\[{comma_separated(value)}\]",
        }
    return image.rlike(rf"\A{payload_patterns['M']}\z")


def get_valid_text(tag: str, payload: Column) -> Column:
    """Return the string content of an ``S``, ``N`` or ``B`` payload; null if it does not match the tag."""
    return F.when(payload_matches_tag(tag, payload), strict_json.unmarked(payload))


def parse_set_payload(tag: str, payload: Column) -> Column:
    """Parse a valid set into a deduplicated, ascending array of strings, normalized numbers or hex-encoded bytes."""
    texts = F.transform(strict_json.as_flat_array(payload), strict_json.unmarked)
    if tag == "NS":
        normalized = F.transform(
            texts, lambda text: let(numbers.parse_number(text), numbers.plain_text)
        )
        with_sort_keys = F.transform(
            F.array_distinct(normalized),
            lambda text: F.struct(
                let(numbers.parse_number(text), numbers.sort_key).alias("key"),
                text.alias("text"),
            ),
        )
        return F.sort_array(with_sort_keys)["text"]
    if tag == "BS":
        texts = F.transform(texts, lambda text: F.hex(F.unbase64(text)))
    return F.sort_array(F.array_distinct(texts))


def parse_key_values(key_attrs: Column) -> Column:
    """Parse key attributes into a map from name to payload, sorted by name.

    Return null unless there is at least one attribute and all are valid ``S``, ``N`` or ``B`` values.
    """
    return F.coalesce(
        F.when(key_attrs.rlike(_PLAIN_KEYS), _parse_plain_key_values(key_attrs)),
        _parse_json_key_values(key_attrs),
    )


def _parse_json_key_values(key_attrs: Column) -> Column:
    def decode_entry(entry: Column) -> Column:
        tag = get_tag(entry["value"])
        payload = get_payload(entry["value"])
        text = F.when(
            is_valid_value(tag, payload, among=STRING_TAGS),
            strict_json.unmarked(payload),
        )
        return F.struct(
            strict_json.unmarked(entry["key"]).alias("name"), text.alias("text")
        )

    def to_map_if_valid(entries: Column) -> Column:
        is_valid = (F.size(entries) > 0) & F.forall(
            entries, lambda entry: entry["text"].isNotNull()
        )
        return F.when(is_valid, F.map_from_entries(F.sort_array(entries)))

    return let(
        F.transform(F.map_entries(parse_image(key_attrs)), decode_entry),
        to_map_if_valid,
    )


def _parse_plain_key_values(key_attrs: Column) -> Column:
    """Fast path for ``parse_key_values`` that splits plain keys on quotes. Return null for duplicate names."""

    def to_map(parts: Column) -> Column:
        first, second = ((F.get(parts, n), F.get(parts, n + 4)) for n in (1, 7))
        return (
            F.when(second[0].isNull(), F.create_map(*first))
            .when(first[0] < second[0], F.create_map(*first, *second))
            .when(second[0] < first[0], F.create_map(*second, *first))
        )

    return let(F.split(key_attrs, '"'), to_map)


def format_key_values(keys: Column) -> Column:
    """Format the result of ``parse_key_values`` as ``name=payload`` pairs separated by ``|``."""
    pairs = F.transform(
        F.map_entries(keys),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    return F.array_join(pairs, "|")


def item_key(key_attrs: Column) -> Column:
    """Build the key that identifies an item within its stream, ignoring attribute order, whitespace and tag case."""
    fallback_key = format_key_values(_parse_json_key_values(key_attrs))
    return F.when(key_attrs.rlike(_PLAIN_KEYS), _plain_item_key(key_attrs)).otherwise(
        fallback_key
    )


def _plain_item_key(key_attrs: Column) -> Column:
    """Fast path for ``item_key`` on plain keys. Skipping the JSON parser makes it several times faster."""

    def format_key(parts: Column) -> Column:
        # Splitting {"a":{"S":"x"},"b":{"N":"1"}} on quotes puts the names at indexes 1 and 7, the payloads at 5 and 11.
        first, second = (
            F.concat(F.get(parts, n), F.lit("="), F.get(parts, n + 4)) for n in (1, 7)
        )
        is_reversed = F.get(parts, 7) < F.get(parts, 1)
        return F.when(is_reversed, F.concat_ws("|", second, first)).otherwise(
            F.concat_ws("|", first, second)
        )

    return let(F.split(key_attrs, '"'), format_key)


def _parse_member_values(members: Column) -> Column:
    return F.transform_values(
        members, lambda _, fragment: strict_json.as_object(fragment)
    )
