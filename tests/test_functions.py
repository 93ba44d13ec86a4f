"""Test column expressions on handwritten inputs. The malformed JSON is synthetic."""

import json as python_json
import math

import pytest
from pyspark.sql import functions as F

from bylines.functions import arrays, dates, identifiers, json, names, text
from bylines.sources.inline import inline_table
from tests.support.records import day, md5

UNKNOWN_DATE = day("2030-01-01")


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over inputs supplied in the ``value`` column."""

    json.allow_repeated_keys(spark)

    def run(expression, values, sql_type="string"):
        df = inline_table(spark, [(value,) for value in values], f"value {sql_type}")
        return [row[0] for row in df.select(expression).collect()]

    return run


@pytest.fixture
def read(evaluate):
    """Wrap each input in a JSON record as field ``x`` and parse it with the given reader."""

    def run(reader, values):
        records = [python_json.dumps({"x": value}) for value in values]
        return evaluate(json.read("value", found=reader)[0]["found"], records)

    return run


def test_read_accepts_only_a_single_complete_json_object(evaluate):
    valid = ["{}", ' {"x": 1}\n', '{"x": "a", "x": "b"}', '{"x": [{"y": {}}]}']
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"x": "a"}]',
        '{"x": "a"',
        "<html>",
    ]
    invalid += [
        '{"x": 1} tail',
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
        "{'x': 1}",
        '{"y": NaN}',
        "{,}",
    ]
    # Synthetic trailing content that mimics the parser's internal wrapper.
    invalid += ['{},{"seal":1}]} junk', '{}],"x":[{}', '{}],"records":[{},{}']
    sizes = evaluate(F.size(json.read("value", x=json.text("x"))), valid + invalid)
    assert sizes == [1] * len(valid) + [0] * len(invalid)


def test_text_decodes_strings_and_returns_null_for_other_types(read):
    strings = ["", " padded ", 'quote " and \\ and \n', "Žan 😀", "12", "{}", "null"]
    non_strings = [None, 12, 1.5, True, ["a"], {"a": "b"}]
    assert read(json.text("x"), strings + non_strings) == strings + [None] * len(
        non_strings
    )


def test_booleans(read):
    values = [True, False, "true", "false", "TRUE", 1, None]
    assert read(json.boolean("x"), values) == [True, False] + [None] * 5
    assert (
        read(json.boolean_or_string("x"), values)
        == [True, False, True, False] + [None] * 3
    )


def test_parses_integers_and_digit_strings(read):
    invalid = [
        "",
        "many",
        " 7",
        "7\n",
        "7.0",
        7.5,
        True,
        [7],
        None,
        10**20,
        str(10**20),
    ]
    counts = read(json.integer_or_string("x"), [7, "007", -2, *invalid])
    assert counts == [7, 7, -2] + [None] * len(invalid)


def test_malformed_element_does_not_invalidate_array_or_record(evaluate):
    record = {
        "people": [{"name": "A"}, "B", None, [1], {"name": 5}, {"name": "C"}],
        "after": "ok",
    }
    fields = json.read(
        "value", names=json.items("people", json.text("name")), after=json.text("after")
    )
    [[parsed]] = evaluate(fields, [python_json.dumps(record)])
    assert tuple(parsed) == (["A", None, None, None, None, "C"], "ok")


def test_parses_arrays_and_single_objects(read):
    values = [[{"y": "a"}, {"y": "b"}], {"y": "a"}, [], "a", None]
    assert read(json.items("x", json.text("y")), values) == [["a", "b"], [], [], [], []]
    assert read(json.children("x", json.text("y")), values) == [
        ["a", "b"],
        ["a"],
        [],
        [],
        [],
    ]
    assert read(json.length("x"), [*values, [1, "a", None]]) == [
        2,
        None,
        0,
        None,
        None,
        3,
    ]


def test_article_date_uses_first_valid_format(read):
    timestamp_ms = 1_600_000_000_000
    cases = [
        (
            {"date-time": "2021-03-01T23:30:00-02:00", "timestamp": timestamp_ms},
            day("2021-03-02"),
        ),
        ({"date-time": "2021-03-01T00:30+0100"}, day("2021-02-28")),
        ({"date-time": "2021-03-01T23:59:59.999"}, day("2021-03-01")),
        ({"date-time": "2021-03-01"}, day("2021-03-01")),
        (
            {"date-time": "2021-02-30T00:00:00Z", "timestamp": timestamp_ms},
            day("2020-09-13"),
        ),
        ({"date-time": "12:00:00", "timestamp": -1}, day("1969-12-31")),
        (
            {"timestamp": 10**18, "date-parts": [[2020, 2, 29], [1999]]},
            day("2020-02-29"),
        ),
        ({"date-parts": [[2020, 5]]}, day("2020-05-01")),
        ({"date-parts": [[2020]]}, day("2020-01-01")),
        ({"date-parts": [[2020, 13]]}, UNKNOWN_DATE),
        ({"date-parts": [[2021, 2, 29]]}, UNKNOWN_DATE),
        ({"date-parts": [[10**12]]}, UNKNOWN_DATE),
        ({"date-parts": [[None]]}, UNKNOWN_DATE),
        ({"date-parts": [[]]}, UNKNOWN_DATE),
        ({"date-parts": [2020]}, UNKNOWN_DATE),
        ([{"date-parts": [[2020]]}], UNKNOWN_DATE),
        (None, UNKNOWN_DATE),
    ]
    values, expected = zip(*cases)
    assert read(dates.article_day("x"), values) == list(expected)
    assert read(dates.earliest_article_day("x"), values) == list(expected)


def test_earliest_date_uses_sentinel_for_missing_dates(read):
    far_future = [{"date-parts": [[2040]]}]
    assert read(dates.earliest_article_day("x"), far_future) == [day("2040-01-01")]
    assert read(dates.earliest_article_day("x", "y"), far_future) == [UNKNOWN_DATE]


def test_parses_registry_dates(read):
    cases = [
        ({"year": "2020", "month": "02", "day": "29"}, day("2020-02-29")),
        ({"year": "2020", "month": "7"}, day("2020-07-01")),
        ({"year": "2020", "day": "15"}, day("2020-01-01")),
        ({"year": "2020", "month": "13"}, None),
        ({"year": "2020", "month": "May"}, None),
        ({"month": "1", "day": "1"}, None),
    ]
    values, expected = zip(*cases)
    assert read(dates.registry_day("x.{}"), values) == list(expected)


def test_extracts_identifiers_from_text(evaluate):
    ids = ["https://people.example/0000-0001-0002-0003", "0000-0001-0002-000X", None]
    actual = evaluate(identifiers.extract_registry_id("value"), ids)
    assert actual == ["0000-0001-0002-0003", None, None]
    dois = ["see https://doi.example/10.1234/Ab(1):c-d?x", "10.123/short", "10.1234/"]
    assert evaluate(identifiers.extract_doi("value"), dois) == [
        "10.1234/ab(1):c-d",
        None,
        None,
    ]


def test_surrogate_id_skips_nulls_and_is_null_if_all_parts_are_null(evaluate):
    sid = identifiers.surrogate_id(F.col("value")[0], F.col("value")[1])
    actual = evaluate(sid, [["a", "ž"], [None, "b"], [None, None]], "array<string>")
    assert actual == [md5("až"), md5("b"), None]


def test_full_names_are_not_trimmed(evaluate):
    name = names.full_name(F.col("value")[0], F.col("value")[1])
    parts = [["Ana", "Novak"], ["Ana", None], [None, "Novak"], ["", None], [None, None]]
    assert evaluate(name, parts, "array<string>") == [
        "Ana Novak",
        "Ana ",
        "Novak",
        " ",
        "",
    ]


def test_initials_match_if_either_set_contains_the_other(evaluate):
    is_match = names.initials_match(
        names.initials(F.col("value")[0]), names.initials(F.col("value")[1])
    )
    pairs = [
        ["ž.  novak", "Žan B. Novak"],
        ["Novak Ana", "A. N."],
        ["", "Bo"],
        ["Z. N.", "Ž. N."],
    ]
    assert evaluate(is_match, pairs, "array<string>") == [True, True, True, False]


def test_majority_vote_breaks_ties_by_first_occurrence(evaluate):
    winners = evaluate(
        arrays.majority_vote("value"), [list("babca"), list("baaca")], "array<string>"
    )
    assert [(winner.label, winner.votes) for winner in winners] == [("b", 2), ("a", 3)]


def test_run_length_encoding(evaluate):
    runs = evaluate(
        arrays.run_length_encode("value"), [list("aabccc"), []], "array<string>"
    )
    assert runs == [[("a", 2), ("b", 1), ("c", 3)], []]


def test_valid_vector_is_complete_finite_and_nonzero(spark):
    invalid = [None, [1.0], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    df = spark.createDataFrame(
        [(v,) for v in [[0.0, 1e-300], *invalid]], "v array<double>"
    )
    assert df.filter(arrays.is_valid_vector("v", 2)).collect() == [([0.0, 1e-300],)]


def test_tokenization(evaluate):
    assert evaluate(text.words("value", 3), ["Über 2 ab_Été-x9abc"]) == [
        ["über", "été", "abc"]
    ]
    assert evaluate(text.letter_trigrams("value"), ["Où, a"]) == [
        [" où", "où ", "ù a", " a "]
    ]
    assert evaluate(text.strip_markup("value"), ["<p>1 < 2 > 0</p>"]) == [" 1 < 2 > 0 "]
