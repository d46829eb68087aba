import json
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.functions.json_text import parse_json_array
from matchmart.functions.parsing import LENIENT, STRICT
from matchmart.functions.text import blank_to_null, fold_name, with_one_letter_dropped
from tests.support import collect_rows


def apply(spark, column_fn, texts) -> dict:
    df = spark.range(1).select(
        F.explode(F.lit(list(texts)).cast("array<string>")).alias("text")
    )
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


VALID_PARSE_CASES = {
    "long": {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1, None: None},
    "integer": {"2147483647": 2147483647},
    "date": {" 2024-02-29 ": date(2024, 2, 29)},
    "time": {"09:05": "09:05:00", " 23:59:59 ": "23:59:59"},
    "minute": {"45+2": 45, "90+": 90, "7": 7},
    "stoppage": {"45+2": 2, "90+": None, "7": None, "1+2+3": 2},
}
UNPARSEABLE_VALUES = {
    "long": [
        "",
        "-",
        "1.0",
        "1e2",
        "\t1",
        "1\n",
        "\x7f1",
        "1\x7f",
        "1 2",
        "٣",
        str(2**63),
    ],
    "integer": ["2147483648"],
    "date": [
        "2022-02-30",
        "2022-8-9",
        "2022-08",
        "2022-08-09 10:00",
        "0000-01-01",
        "TBC",
    ],
    "time": ["24:00", "9:00", "10:60", "10:00:60"],
    "minute": ["67'", "+3"],
    "stoppage": ["45+x"],
}


@pytest.mark.parametrize("reader", [LENIENT, STRICT], ids=["lenient", "strict"])
@pytest.mark.parametrize("kind", VALID_PARSE_CASES)
def test_parses_valid_values(spark, reader, kind):
    assert (
        apply(spark, getattr(reader, kind), VALID_PARSE_CASES[kind])
        == VALID_PARSE_CASES[kind]
    )


@pytest.mark.parametrize("kind", UNPARSEABLE_VALUES)
def test_unparseable_values_are_null_when_lenient_and_raise_when_strict(spark, kind):
    assert apply(
        spark, getattr(LENIENT, kind), UNPARSEABLE_VALUES[kind]
    ) == dict.fromkeys(UNPARSEABLE_VALUES[kind])
    with pytest.raises(PySparkException, match="is unreadable as"):
        apply(spark, getattr(STRICT, kind), UNPARSEABLE_VALUES[kind])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" +-.e\t0123456789", max_size=21), min_size=40, max_size=40))
def test_long_parsing_matches_python_reference(spark, texts):
    def parse_long(text: str) -> int | None:
        is_integer = re.fullmatch("[+-]?[0-9]+", text.strip(" "))
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    assert apply(spark, LENIENT.long, texts) == {
        text: parse_long(text) for text in texts
    }


def test_text_helpers(spark):
    assert apply(spark, blank_to_null, ["", " "]) == {"": None, " ": " "}
    assert set(apply(spark, fold_name, ["Ž. MÜLLER ", "z  müller"]).values()) == {
        "z muller"
    }
    assert apply(spark, with_one_letter_dropped, ["a😀c"]) == {
        "a😀c": ["😀c", "ac", "a😀"]
    }


def values_of_a(body):
    return parse_json_array(body, StructType().add("a", "string"))["a"]


def test_parse_json_array_returns_null_unless_body_is_one_valid_array(spark):
    # Synthetic bodies covering malformed JSON and non-array values.
    invalid_bodies = [
        "",
        " ",
        "null",
        "{}",
        "[",
        '[{"a":1}',
        "[1,]",
        "[01]",
        "[NaN]",
        "[{'a':1}]",
        "[{1.5:2.5}]",
    ]
    invalid_bodies += [
        '[{"a":"\t"}]',
        '[{"a":1.}]',
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        "[]]}",
        '"[]"',
        None,
    ]
    assert apply(spark, values_of_a, invalid_bodies) == dict.fromkeys(invalid_bodies)


def test_parse_json_array_skips_non_object_elements(spark):
    expected_by_body = {
        " [\n] ": [],
        '[null, 1, "{\\"a\\": 1}", [{"a": 2}], {}, {"a": "\\u00e9", "A": 3}]': [
            None,
            "é",
        ],
        '[{"a": 1, "a": true}]': ["true"],
    }
    assert apply(spark, values_of_a, expected_by_body) == expected_by_body


def test_parse_json_array_preserves_number_formatting(spark):
    numbers = ["7", "-0", "1.50", "1e3", "-2.5E-10", "1" * 50]
    text = 'quoted: 1.50 "x": -0 \\'
    expected_by_body = {
        f'[{{"a": {json.dumps(text)}}}, {{"b": [1.0], "a":\n{number}}}]': [text, number]
        for number in numbers
    }
    assert apply(spark, values_of_a, expected_by_body) == expected_by_body


def test_parse_json_array_does_not_truncate_large_body(spark):
    body = (
        json.dumps([{"a": '\\"' * 50, "b": ["x"] * 20}] * 10_000)[:-1]
        + ', {"a": 1.10}]'
    )
    [values] = apply(spark, values_of_a, [body]).values()
    assert (len(values), values[-1]) == (10_001, "1.10")
