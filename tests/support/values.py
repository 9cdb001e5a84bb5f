"""Reference implementation of tagged value decoding, using recursion, fractions and the standard JSON parser."""

import base64
import json
import re
from decimal import Decimal
from fractions import Fraction

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?"
BASE64_PATTERN = r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"


def to_sequence_key(number):
    return (
        number.zfill(40)
        if isinstance(number, str) and re.fullmatch("[0-9]{1,40}", number)
        else None
    )


def parse_json_object(text):
    try:
        parsed = json.loads(
            text, parse_float=Decimal, parse_constant=lambda name: json.loads("")
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def to_canonical_json(value):
    """Serialize a parsed JSON value so that equal ``Decimal`` numbers produce the same text."""
    return json.dumps(value, default=lambda number: {"fraction": str(Fraction(number))})


def parse_attributes(text):
    """Return ``(name, value, tag, payload)`` for each top-level attribute."""
    return [
        (name, value, *split(value))
        for name, value in (parse_json_object(text) or {}).items()
    ]


def split(value):
    if not isinstance(value, dict) or not value:
        return None, None
    name, payload = next(iter(value.items()))
    return name.upper(), payload


def is_valid_value(value):
    tag, payload = split(value)
    if tag in ("S", "N", "B"):
        pattern = {"S": "(?s).*", "N": NUMBER_PATTERN, "B": BASE64_PATTERN}[tag]
        return isinstance(payload, str) and bool(re.fullmatch(pattern, payload))
    if tag in ("SS", "NS", "BS"):
        return isinstance(payload, list) and all(
            is_valid_value({tag[0]: member}) for member in payload
        )
    return tag == "NULL" or isinstance(
        payload, {"BOOL": bool, "L": list, "M": dict}.get(tag, ())
    )


def normalize_value(value):
    """Normalize a tagged value for equality comparison. Raise ``ValueError`` if any part is invalid."""
    if not is_valid_value(value):
        raise ValueError(value)
    tag, payload = split(value)
    if tag == "L":
        return tag, [normalize_value(member) for member in payload]
    if tag == "M":
        return tag, {name: normalize_value(member) for name, member in payload.items()}
    if tag in ("SS", "NS", "BS"):
        return tag, {normalize_value({tag[0]: member})[1] for member in payload}
    return tag, {"N": Fraction, "B": base64.b64decode, "NULL": lambda _: None}.get(
        tag, lambda x: x
    )(payload)


def normalize_image(text):
    """Return the normalized value of each attribute, or None if the image is invalid."""
    try:
        return normalize_value({"M": parse_json_object(text)})[1]
    except ValueError:
        return None


def spelled(number):
    """Format a fraction in plain decimal notation. Its decimal expansion must be finite."""
    scale = 0
    while (number * 10**scale).denominator > 1:
        scale += 1
    digits = str(abs(number * 10**scale)).zfill(scale + 1)
    return "-" * (number < 0) + (
        f"{digits[:-scale]}.{digits[-scale:]}" if scale else digits
    )


def fit_decimal(number, precision, scale):
    scaled = number * 10**scale
    return number if scaled.denominator == 1 and abs(scaled) < 10**precision else None


def plain(value):
    tag, payload = split(value)
    if tag == "M":
        return (
            "{"
            + ",".join(
                f"{plain({'S': name})}:{plain(payload[name])}"
                for name in sorted(payload)
            )
            + "}"
        )
    if tag == "L":
        return "[" + ",".join(map(plain, payload)) + "]"
    if tag == "NS":
        return "[" + ",".join(map(spelled, sorted(normalize_value(value)[1]))) + "]"
    if tag in ("SS", "BS"):
        return plain({"L": [{"S": member} for member in sorted(set(payload))]})
    if tag == "N":
        return spelled(Fraction(payload))
    return "null" if tag == "NULL" else json.dumps(payload, ensure_ascii=False)


def item_key(key_attrs):
    attributes = sorted(parse_attributes(key_attrs))
    if attributes and all(
        tag in ("S", "N", "B") and is_valid_value(value)
        for _, value, tag, _ in attributes
    ):
        return "|".join(f"{name}={payload}" for name, _, _, payload in attributes)
    return None


def get_typed_payload(item, name, tag):
    value = (item or {}).get(name)
    return split(value)[1] if split(value)[0] == tag and is_valid_value(value) else None


def get_decimal_attribute(item, name, precision, scale):
    text = get_typed_payload(item, name, "N")
    return None if text is None else fit_decimal(Fraction(text), precision, scale)


def get_status_and_amount(image):
    item = parse_json_object(image)
    return get_typed_payload(item, "status", "S"), get_decimal_attribute(
        item, "amount", 18, 2
    )
