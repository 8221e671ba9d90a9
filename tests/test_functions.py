"""Test column expressions and payload helpers against independent Python implementations on generated input."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loadcheck.functions import json_values, names
from loadcheck.functions.row_keys import string_hash
from loadcheck.functions.text import decode_utf8, is_utf8
from loadcheck.operators import payloads
from loadcheck.operators.messages import with_row_key
from loadcheck.runtime import create_small_df
from tests import brute_force
from tests.support import collect

spark_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
python_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

_TEXT = st.text('ab"\\:,{}[]null.0 é\n\x01🚗', max_size=8)
_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXT
)
_NAMES = st.sampled_from(["a", "b", "", 'c":null,', "é"])
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(_NAMES, children),
    max_leaves=6,
)
_NEARLY_UTF8 = st.lists(
    st.sampled_from(b"a\x80\x8f\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff")
).map(bytes)
_RECORDS = st.lists(st.dictionaries(_NAMES, _VALUES), max_size=4)
BODIES = st.builds(
    json.dumps, _RECORDS, indent=st.sampled_from([None, 1]), ensure_ascii=st.booleans()
)
# JSON bodies corrupted by truncation or by overwriting one character.
CORRUPTED_BODIES = st.builds(
    lambda body, pos, replacement, truncate: body[: pos % len(body)]
    + ("" if truncate else replacement + body[pos % len(body) + 1 :]),
    st.builds(json.dumps, _RECORDS, ensure_ascii=st.just(False)),
    st.integers(0, 200),
    st.sampled_from('[]{}",: 0'),
    st.booleans(),
)


def evaluate(spark, values, data_type, *expressions):
    result_df = create_small_df(spark, zip(values), f"value {data_type}").select(
        *expressions
    )
    return [tuple(row.values()) for row in collect(result_df)]


@pytest.mark.parametrize(
    ("message", "key"),
    [
        (None, "1700000000000-0"),
        ("", "1700000000000-0"),
        ("hello", "1700000000000-99162322"),
        ("Aa", "1700000000000-2112"),
        ("BB", "1700000000000-2112"),
        ("é", "1700000000000-233"),
        ("\U0001f600", "1700000000000-1772899"),
        ('{"id":1}', "1700000000000--1467823578"),
        ("polygenelubricants", "1700000000000--2147483648"),
    ],
)
def test_row_key_combines_timestamp_and_message_hash(spark, message, key):
    keyed_df = with_row_key(
        create_small_df(spark, [(message,)], "message string"), lit(1_700_000_000_000)
    )
    assert keyed_df.first().row_key == key


@spark_settings
@given(st.lists(st.text(), min_size=100, max_size=100))
def test_string_hash_uses_utf16_code_units(spark, texts):
    expected = [(brute_force.string_hash(text),) for text in texts]
    assert evaluate(spark, texts, "string", string_hash(col("value"))) == expected


@spark_settings
@given(st.lists(_NEARLY_UTF8, min_size=100))
def test_decode_utf8_replaces_each_invalid_sequence(spark, values):
    expected = [
        (text := value.decode("utf-8", "replace"), text.encode() == value)
        for value in values
    ]
    assert (
        evaluate(spark, values, "binary", decode_utf8("value"), is_utf8("value"))
        == expected
    )


@spark_settings
@given(st.lists(BODIES | CORRUPTED_BODIES, min_size=40, max_size=40))
def test_payload_parsing_matches_brute_force(spark, bodies):
    payloads_df = create_small_df(
        spark, enumerate(bodies), "payload_id long, body string"
    )
    validated_rows = sorted(
        collect(payloads.validate(payloads_df)), key=lambda row: row["payload_id"]
    )
    expected_shapes = [
        (shape, trailing)
        for shape, _, trailing in map(brute_force.shape_and_records, bodies)
    ]
    assert [
        (row["shape"], row["trailing_text"]) for row in validated_rows
    ] == expected_shapes

    messages = sorted(
        collect(payloads.record_messages(payloads_df)),
        key=lambda row: (row["payload_id"], row["record_no"]),
    )
    expected = [
        brute_force.to_canonical_json(record.plain())
        for body in bodies
        for record in brute_force.parse_all_records(body)
    ]
    assert [
        brute_force.canonicalize_message(row["value"]) for row in messages
    ] == expected


def test_json_parsing_rejects_trailing_content(spark):
    texts = [
        '{"a":1}',
        ' {"a":1}\n',
        '{"a":1},0]',
        '{"a":1}]',
        '{"a":1} {"a":1}',
        "",
        None,
    ]
    parsed_df = json_values.with_parsed_json(
        create_small_df(spark, zip(texts), "text string"), "value", col("text")
    )
    is_object_flags = [
        row[0]
        for row in parsed_df.select(json_values.is_object(col("value"))).collect()
    ]
    assert is_object_flags == [True] * 2 + [False] * 5


def test_long_strings_do_not_overflow_the_regex_engine(spark):
    body = json.dumps(
        {"note": 'a\\"' * 300_000, "gone": None, "amounts": [1.0] * 50_000}
    )
    (message,) = collect(
        payloads.record_messages(create_small_df(spark, [(body,)], "body string"))
    )
    assert json.loads(message["value"]) == {
        "note": 'a\\"' * 300_000,
        "amounts": [1.0] * 50_000,
    }


def test_distinct_topics_map_to_distinct_table_names():
    topics = [
        "claims_home",
        "Claims_Home",
        "claims.home",
        "claims-home",
        " claims_home",
        "",
        "é" * 249,
    ]
    table_names = [
        names.validate_table_name(names.table_for_topic(topic)) for topic in topics
    ]
    assert table_names[0] == "claims_home"
    assert len({table_name.lower() for table_name in table_names}) == len(topics)


@pytest.mark.parametrize("topic", ["", " claims", "claims\n", "a/b", "é", "x" * 250])
def test_invalid_topic_names_are_rejected(topic):
    with pytest.raises(ValueError, match="invalid topic name"):
        names.validate_topic_name(topic)
