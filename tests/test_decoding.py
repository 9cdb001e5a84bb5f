import base64
import json
import zlib
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from shardwake.functions import nested, numbers, tagged
from shardwake.functions.compression import inflate_text
from shardwake.functions.typed import ANY, decode_image, set_of
from shardwake.jobs.exporting import write_plain_items, write_typed_items
from shardwake.operators.attributes import (
    convert_attributes,
    decode_typed_items,
    with_new_image,
)
from shardwake.operators.envelopes import validate_lines, with_line_seq_key
from shardwake.operators.inference import schema_from_profile, profile_attributes
from shardwake.operators.records import deduplicate_records
from shardwake.queries.item_schemas import STATUS_AND_AMOUNT_SCHEMA, DEFAULT_ITEM_SCHEMA
from shardwake.sinks.tables import Table
from shardwake.sources.schemas import ARCHIVE_LINES_SCHEMA
from tests.support import values as slow
from tests.support.hostile import CORRUPTIONS
from tests.support.rows import STREAM, make_delivery, create_df, image, key, log, values

FEW_LARGE_EXAMPLES = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

MONEY_TYPE = DecimalType(12, 2)
LINE_SCHEMA = StructType().add("sku", "string").add("qty", "long")
ORDER_SCHEMA = (
    StructType()
    .add("name", "string")
    .add("price", MONEY_TYPE)
    .add("paid", "boolean")
    .add("blob", "binary")
    .add("tags", set_of(StringType()))
    .add("limits", set_of(MONEY_TYPE))
    .add("prints", set_of(BinaryType()))
    .add("lines", ArrayType(LINE_SCHEMA))
    .add("notes", MapType(StringType(), StringType()))
)

money_strategy = st.decimals(-9_999_999_999, 9_999_999_999, places=2)
lines = st.fixed_dictionaries(
    {"sku": st.none() | st.text(), "qty": st.integers(-(2**63), 2**63 - 1)}
)
orders = st.fixed_dictionaries(
    {
        "name": st.none() | st.text(),
        "price": money_strategy,
        "paid": st.booleans(),
        "blob": st.binary(),
        "tags": st.sets(st.text(), max_size=3).map(sorted),
        "limits": st.sets(money_strategy, max_size=3).map(sorted),
        "prints": st.sets(st.binary(), max_size=3).map(sorted),
        "lines": st.lists(st.none() | lines, max_size=2),
        "notes": st.dictionaries(st.text(), st.none() | st.text(), max_size=2),
    }
)


def encode(value, data_type):
    match value, data_type:
        case None, _:
            return {"NULL": True}
        case _, StructType():
            return {
                "M": {
                    field.name: encode(value[field.name], field.dataType)
                    for field in data_type
                }
            }
        case _, MapType():
            return {
                "M": {
                    name: encode(member, data_type.valueType)
                    for name, member in value.items()
                }
            }
        case _, ArrayType(containsNull=True):
            return {"L": [encode(member, data_type.elementType) for member in value]}
        case _, ArrayType(elementType=member_type):
            tag = {StringType(): "S", BinaryType(): "B"}.get(member_type, "N")
            return {
                f"{tag}S": [
                    encode(member, member_type)[tag] for member in value[::-1] + value
                ]
            }
        case bool(), _:
            return {"BOOL": value}
        case bytes(), _:
            return {"B": base64.b64encode(value).decode()}
    return {"S" if isinstance(value, str) else "N": str(value)}


def evaluate(spark, build_expr, *texts):
    df = create_df(spark, "text string", ({"text": text} for text in texts))
    return [
        row.asDict(recursive=True)["v"]
        for row in df.select(build_expr(F.col("text")).alias("v")).collect()
    ]


def make_records_with_images(spark, *images):
    return deduplicate_records(
        log(
            spark,
            *(
                make_delivery(n, "a", n, new_image=text)
                for n, text in enumerate(images)
            ),
        )
    )


@FEW_LARGE_EXAMPLES
@given(st.lists(orders, min_size=15, max_size=15))
def test_encode_decode_round_trip(spark, items):
    images = [
        json.dumps(encode(item, ORDER_SCHEMA)["M"], ensure_ascii=n % 2 == 0)
        for n, item in enumerate(items)
    ]
    assert (
        evaluate(spark, lambda text: decode_image(text, ORDER_SCHEMA), *images) == items
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.from_regex(slow.NUMBER_PATTERN, fullmatch=True), min_size=60, max_size=60
    )
)
def test_numbers_are_normalized_and_sorted_numerically(spark, texts):
    normalized = evaluate(
        spark, lambda text: numbers.plain_text(numbers.parse_number(text)), *texts
    )
    assert normalized == [slow.spelled(Fraction(text)) for text in texts]

    def parse_number_set(text):
        return tagged.parse_set_payload(
            "NS", tagged.get_payload(F.map_values(tagged.parse_image(text))[0])
        )

    [sorted_numbers] = evaluate(
        spark, parse_number_set, json.dumps({"a": {"NS": texts}})
    )
    assert sorted_numbers == sorted(set(normalized), key=Fraction)


def test_exact_decimal_is_null_on_precision_loss(spark):
    texts = ["1.50", "1E+3", "-7", "1.500", "1.005", "1E+100", "10000000000", "x", None]
    expected = [Decimal("1.5"), 1000, -7, Decimal("1.5"), None, None, None, None, None]
    assert (
        evaluate(
            spark, lambda text: numbers.parse_exact_decimal(text, MONEY_TYPE), *texts
        )
        == expected
    )


def test_schema_mismatches_are_detected_at_any_depth(spark):
    cases = {
        '{"lines":{"L":[{"M":{"qty":{"N":"4"}}},{"NULL":true}]},"other":"ignored"}': False,
        '{"lines":{"L":[{"M":{"qty":{"N":"4.5"}}}]}}': True,
        '{"lines":{"L":[{"M":{"qty":{"N":"9223372036854775808"}}}]}}': True,
        '{"notes":{"M":{"a":{"N":"1"}}}}': True,
        '{"limits":{"NS":["1","0.001"]}}': True,
        '{"name":null}': True,
        "{}": False,
    }
    decoded = decode_typed_items(make_records_with_images(spark, *cases), ORDER_SCHEMA)
    assert dict(decoded.select("image", "has_mismatch").collect()) == cases


def test_inexact_data_type_is_rejected(spark):
    with pytest.raises(TypeError, match="double"):
        decode_image(F.col("text"), StructType().add("price", "double"))


def test_converter_overrides_decoding_for_its_tag_only(spark):
    schema = StructType().add("note", "string").add("name", "string")
    converters = {"B": lambda payload: F.decode(F.unbase64(payload), "utf-8")}
    text = '{"note":{"B":"aGk="},"name":{"S":"n"}}'
    decoded = evaluate(
        spark, lambda column: decode_image(column, schema, converters), text
    )
    assert decoded == [{"note": "hi", "name": "n"}]


def test_tags_without_converter_use_default_conversion(spark):
    records = make_records_with_images(
        spark,
        '{"a":{"S":"x"},"b":{"B":"AAH/"},"c":{"NS":["10","9"]},"d":{"NULL":true}}',
    )
    converted = convert_attributes(records, ("S", "B", "NS", "NULL"), {"S": F.upper})
    assert values(converted, "attribute", "value_text", "outcome") == [
        ("a", "X", "unpacked"),
        ("b", "0001FF", "default"),
        ("c", '["9","10"]', "default"),
        ("d", None, "default"),
    ]


@pytest.mark.parametrize("depth", [450, 520, 6000])
def test_large_deeply_nested_images_are_not_truncated(spark, depth):
    note = 'say "é"\\ ' * 40_000
    text = (
        '{"deep":'
        + '{"L":[' * depth
        + '{"N":"1"}'
        + "]}" * depth
        + f',"status":{json.dumps({"S": note})}}}'
    )
    assert evaluate(
        spark,
        lambda column: decode_image(column, STATUS_AND_AMOUNT_SCHEMA)["status"],
        text,
    ) == [note]
    assert evaluate(spark, lambda column: nested.leaves(column)[0]["depth"], text) == [
        depth
    ]
    [plain] = evaluate(spark, nested.plain_json, text)
    assert (
        plain
        == '{"deep":'
        + "[" * depth
        + "1"
        + "]" * depth
        + f',"status":{json.dumps(note, ensure_ascii=False)}}}'
    )


DEEPLY_NESTED_JSON = '{"M":{"a":' * 6000 + '{"NULL":null}' + "}}" * 6000
OVERSIZED_ATTRIBUTES = [
    f'"deep":{DEEPLY_NESTED_JSON}',
    '"long":{"NULL":' + "7" * 1100 + "}",
    f'"{"n" * 60_000}":{{"S":"x"}}',
]


def test_value_exceeding_parser_limits_does_not_affect_siblings_at_any_depth(spark):
    town = '"town":{"s":"\\"\\u00e9\\n[", "x":null}'
    images = [
        f' {{ {oversized} ,"status":{{"S":"a"}},"ship_to":{{"M":{{{oversized},{town}}}}},'
        f'"lines":{{"L":[{{"M":{{{oversized}}}}},{{}},5]}}}}\n'
        for oversized in OVERSIZED_ATTRIBUTES
    ]

    def summarize_image(text):
        item = decode_image(text, DEFAULT_ITEM_SCHEMA)
        fields = [
            item["status"],
            item["ship_to"]["town"],
            item["lines"]["tag"],
            tagged.attribute_count(text),
        ]
        return F.struct(*fields, nested.leaves(text).isNotNull())

    expected = ["a", '"é\n[', ["M", None, None], 4, True]
    assert [
        list(row.values()) for row in evaluate(spark, summarize_image, *images)
    ] == [expected] * 3
    assert evaluate(spark, tagged.item_key, f"{{{OVERSIZED_ATTRIBUTES[2]}}}") == [
        "n" * 60_000 + "=x"
    ]


def test_malformed_json_exceeding_parser_limits_is_rejected(spark):
    texts = [
        corrupt(f"{{{oversized}}}")
        for oversized in OVERSIZED_ATTRIBUTES
        for corrupt in CORRUPTIONS
    ]
    assert set(evaluate(spark, tagged.attribute_count, *texts)) == {None}
    assert evaluate(spark, nested.leaves, *texts) == [None] * len(texts)


def test_archived_images_preserve_numeric_literals_and_deep_nesting(spark):
    images = [
        '{"a":{"NULL":[1e400,0.12345678901234567890123,-0.0]},"b":{"S":": 1.5 "}}',
        f'{{"deep":{DEEPLY_NESTED_JSON}}}',
    ]
    line_template = '{"dynamodb":{"SequenceNumber":"%d","NewImage":%s}}'
    rows = [
        {"raw_line": line_template % indexed_image}
        for indexed_image in enumerate(images)
    ]
    lines_df = create_df(spark, ARCHIVE_LINES_SCHEMA, rows)
    assert values(validate_lines(lines_df), "new_image", "verdict") == [
        (text, "ok") for text in images
    ]
    assert values(with_line_seq_key(lines_df), "seq_key") == [key(0), key(1)]


def test_decompressed_text_is_not_truncated_in_large_batches(spark):
    compressed = base64.b64encode(zlib.compress(b"x" * 7_000_000)).decode()
    lengths = spark.range(7, numPartitions=1).select(
        F.length(inflate_text(F.when(F.col("id") != 3, compressed)))
    )
    assert [row[0] for row in lengths.collect()] == [7_000_000] * 3 + [None] + [
        7_000_000
    ] * 3


def test_unpaired_surrogate_does_not_fail_job(spark):
    # Synthetic input, deliberately corrupted with an unpaired surrogate.
    text = r'{"status":{"S":"a\ud800 \\ud800 😀"}}'
    assert evaluate(spark, nested.plain_json, text) == ['{"status":"a? \\\\ud800 😀"}']
    assert evaluate(spark, tagged.item_key, text) == ["status=a? \\ud800 😀"]


def test_keep_empty_retains_records_without_new_image(spark):
    records = make_records_with_images(spark, image(), None)
    assert values(with_new_image(records), "new_image") == [image()]
    assert values(with_new_image(records, keep_empty=True), "new_image") == [
        image(),
        "{}",
    ]


def test_inferred_schema_decodes_without_mismatches(spark):
    records = make_records_with_images(
        spark,
        '{"n":{"N":"1.25"},"big":{"N":"1E+60"},"mixed":{"S":"x"},"tags":{"SS":["a"]},"m":{"M":{"a":{"N":"1"}}}}',
        '{"n":{"N":"-300"},"mixed":{"N":"1"},"tags":{"NULL":true},"a.b":{"L":[{"BOOL":true}]}}',
    )
    schema = schema_from_profile(profile_attributes(records))
    assert [schema[name].dataType for name in ("n", "big", "mixed")] == [
        DecimalType(38, 2),
        ANY,
        ANY,
    ]
    assert values(decode_typed_items(records, schema), "has_mismatch") == [False, False]
    with pytest.raises(ValueError, match="more than 3"):
        schema_from_profile(profile_attributes(records), max_fields=3)


def test_exports_quarantine_unconvertible_records(spark, tmp_path):
    # The truncated image is synthetic test data.
    records = make_records_with_images(
        spark, image(amount="2.50"), image(amount="x"), '{"status"'
    )
    write_typed_items(records, f"{tmp_path}/typed", STATUS_AND_AMOUNT_SCHEMA)
    assert values(Table(spark, f"{tmp_path}/typed/problems").read(), "problem") == [
        "mismatch",
        "not_an_object",
    ]

    write_plain_items(records, f"{tmp_path}/plain")
    [line] = values(Table(spark, f"{tmp_path}/plain/items", "text").read())
    item = {"amount": 2.5, "status": "open"}
    assert json.loads(line) == {
        "stream_arn": STREAM,
        "shard_id": "a",
        "seq_key": key(0),
        "item": item,
    }
    assert values(Table(spark, f"{tmp_path}/plain/quarantine").read(), "seq_key") == [
        key(1),
        key(2),
    ]
