"""Tests for column expressions, using fixed examples and random strings built from edge-case fragments."""

import csv
import io
import random
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, arrays_zip, col, lit, transform

from beamledger.functions import cells, markup, names, numbers, text
from beamledger.functions.similarity import lcs_lengths, score
from tests.brute_force import basics, evidence, ingest, registry
from tests.brute_force import names as slow_names
from tests.odd_tables import EM_SPACE, NO_BREAK


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"number int, x {data_type}")
    return [row[0] for row in df.orderBy("number").select(expression).collect()]


def assert_evaluates_to(spark, expression, examples):
    assert dict(zip(examples, evaluate(spark, expression, examples))) == examples


def generate_random_strings(parts, count=2000, max_parts=9):
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts, k=rng.randint(0, max_parts))) for _ in range(count)
    ]


def test_strips_and_collapses_unicode_whitespace(spark):
    assert set(text.WHITE_SPACE) == set(basics.WHITESPACE)
    padded = f"{basics.WHITESPACE}a{basics.WHITESPACE}b c\td{basics.WHITESPACE}"
    assert_evaluates_to(
        spark, text.collapse_whitespace(text.strip("x")), {padded: "a b c d"}
    )


def test_placeholders_become_null(spark):
    examples = {
        " N/A\n": None,
        "UNSPECIFIED": None,
        NO_BREAK: None,
        "": None,
        "Namibia ": "Namibia",
        "é  é": "é  é",
    }
    assert_evaluates_to(spark, text.stated_value("x"), examples)


def test_extracts_max_number_from_energy_text(spark):
    examples = {
        "16-18.5 MeV": 18.5,
        "30/70": 70.0,
        "18,5": 18.0,
        "-5": 5.0,
        "1e3": 3.0,
        "1.2.30": 30.0,
        "variable": None,
    }
    assert_evaluates_to(spark, numbers.extract_max_number("x"), examples)


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(0)
    medians = [
        (rng.randrange(9999) / 10 + rng.randrange(9999) / 100) / 2 for _ in range(500)
    ]
    values = [0.0, 18.0, 16.25, 1e-7, 0.002, 1e7, 2e23, 123456789.125, 1e300, *medians]
    assert evaluate(spark, numbers.format_decimal(col("x")), values, "double") == list(
        map(registry.printed, values)
    )


def test_truncates_text_at_word_boundary(spark):
    examples = {
        "one two": "one two",
        "one two three": "one…",
        "unbreakable": "unbreak…",
        "a b\nc\nd\n": "a…",
    }
    assert_evaluates_to(spark, text.truncate_text(col("x"), 7), examples)


def test_vendor_keys_and_alias_rules(spark):
    assert_evaluates_to(
        spark,
        names.clean_name("x"),
        {"Foo Inc. ,": "Foo Inc.", "  GE   Healthcare ;": "GE Healthcare", "-": ""},
    )
    assert_evaluates_to(
        spark,
        names.strong_key("x"),
        {
            "Ionetix S.A.": "ionetix s a",
            "Systems Ltd": "",
            "Énergie (EN) AG": "énergie",
        },
    )
    rule_no = names.alias_rule_no("x", "x")
    assert_evaluates_to(
        spark,
        rule_no,
        {
            "best cyclotron corporation": 5,
            "cyclotron corporation": 7,
            "cti lab": 3,
            "acti": None,
        },
    )


def test_keys_match_reference_on_random_names(spark):
    values = generate_random_strings(
        [
            "(",
            ")",
            " ",
            ".",
            "-",
            "Inc",
            "co",
            "x" * 19,
            "É",
            "İ",
            "_",
            "²",
            "𝒳",
            NO_BREAK,
            "\n",
            "the",
        ]
    )
    keys = array(
        names.clean_name("x"),
        names.light_key("x"),
        names.strong_key("x"),
        names.match_key("x"),
    )
    reference_fns = (
        slow_names.tidy,
        slow_names.light_key,
        slow_names.strong_key,
        slow_names.match_key,
    )
    assert evaluate(spark, keys, values) == [
        [key_fn(value) for key_fn in reference_fns] for value in values
    ]


def test_scores_match_reference_around_64_bit_word_boundary(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices("ab 医𝒳", k=length))
        for length in (0, 1, 2, 30, 63, 64, 64, 65, 130)
    ]
    pairs_df = spark.createDataFrame(
        [(left, right) for left in keys for right in keys], "one string, other string"
    )
    for left, right, actual in pairs_df.withColumn(
        "score", score("one", "other")
    ).collect():
        assert actual == slow_names.key_score(left, right)


def test_similarity_scores_and_lcs_lengths(spark):
    assert_evaluates_to(
        spark,
        score("x", lit("scanditronix")),
        {"scanditronics": 88.0, "scanditronix": 100.0, "": 0.0, None: 0.0},
    )
    texts = generate_random_strings("ab医𝒳 ", 400, 80)
    expected = list(map(slow_names.common_length, texts, texts[1:]))
    assert list(lcs_lengths(pa.array(texts[:-1]), pa.array(texts[1:]))) == expected


def test_lcs_propagates_carry_across_machine_words(monkeypatch):
    monkeypatch.setattr("beamledger.functions.similarity._MASK_WORDS_AT_ONCE", 50_000)
    rng = random.Random(0)
    keys = [
        "".join(rng.choices("ab 医𝒳", k=length))
        for length in (0, 1, 64, 65, 127, 128, 129, 193, 300)
    ]
    keys += ["a" * 192, "a" + "x" * 190 + "b", "ba"]
    long_key = "".join(rng.choices("abcdefg ", k=2_000))
    pairs = [(left, right) for left in keys for right in keys]
    pairs += [(long_key, long_key[::-1]), (long_key, "ag"), ("g", long_key)]
    actual = lcs_lengths(*map(pa.array, zip(*pairs)))
    assert list(actual) == [slow_names.common_length(*pair) for pair in pairs]


def test_tokens_match_reference_on_random_cells(spark):
    parts = [
        "City",
        "MODEL",
        "proton",
        "energy",
        "Proton energy",
        "(MeV)",
        " ",
        " ",
        EM_SPACE,
        ":",
        "-",
        "\t",
        "\r\n",
        "x",
        "\x85",
    ]
    rows = [[cell, None, "last"] for cell in generate_random_strings(parts, 4000)] + [
        None,
        [],
    ]
    actual = evaluate(
        spark,
        arrays_zip(cells.tokenize_cells("x"), cells.extract_label_prefixes("x")),
        rows,
        "array<string>",
    )
    assert [[(token, prefix != "") for token, prefix in row] for row in actual] == list(
        map(ingest.row_tokens, rows)
    )


def test_window_tie_break_prefers_leading_row_number_over_integer_energy(spark):
    rows = [
        ["1", "Austria", "Vienna", "AKH", "Siemens", "M1", energy]
        for energy in ("18.5", "18")
    ]
    assert evaluate(
        spark, cells.find_best_window(col("x"), 6), rows, "array<string>"
    ) == [(0, 2), (10, 1)]


def test_html_to_text_matches_reference_on_random_html(spark):
    pages = generate_random_strings(
        [
            "<",
            ">",
            "<script",
            "</SCRIPT>",
            "<style>",
            "</style>",
            "<br",
            "/",
            "</p",
            " ",
            "\n",
            NO_BREAK,
            "a",
        ]
    )
    assert evaluate(spark, markup.html_to_text("x"), pages) == list(
        map(evidence.plain_text, pages)
    )


def test_html_to_text_matches_reference_on_unbalanced_tags(spark):
    rng = random.Random(0)
    parts = [
        "<script",
        "</script>",
        "<STYLE",
        "</style>",
        "<",
        ">",
        "a",
        "\t",
        "<br",
        "/",
        "</p",
        " ",
        "$0",
    ]
    pages = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3_000)]
    assert evaluate(spark, markup.html_to_text("x"), pages) == list(
        map(evidence.plain_text, pages)
    )


@pytest.mark.parametrize(
    ("opening", "ending", "kept"),
    [
        ("<", "", "<"),
        ("<script>a", "", "a "),
        ("<script>a", "</style>", "a "),
        ("<script", "</script>", ""),
    ],
)
def test_html_to_text_runs_in_linear_time_on_unclosed_tags(
    spark, opening, ending, kept
):
    repeats = 1_500_000 // len(opening)
    start_time = time.monotonic()
    assert evaluate(spark, markup.html_to_text("x"), [opening * repeats + ending]) == [
        (kept * repeats).strip()
    ]
    assert time.monotonic() - start_time < 20


def test_extracts_only_complete_well_formed_json(spark):
    examples = {
        ' {"a": [1]}\n': '{"a": [1]}',
        '{"a": 1, "a": {"b": 1, "b": 2}}': '{"a": 1, "a": {"b": 1, "b": 2}}',
        '{"a": [NaN]}': None,
        '{"a": [1,]}': None,
        '{"a": "\\x"}': None,
        '{"a": {"b": 1}': None,
        "{} x": None,
        "{}]": None,
        '{},"x"]': None,
        "[{}]": None,
        "{'a': 1}": None,
        "": None,
    }
    assert_evaluates_to(spark, markup.extract_valid_json("x", "{"), examples)


def test_csv_parsing_round_trips_csv_writer_output(spark):
    values = (
        generate_random_strings(['"', ",", "\n", "\r\n", "\\", " ", "a", "医"], 1800, 5)
        + ['say "hi"\n' * 5000] * 6
    )
    files = [
        [values[start : start + 3], values[start + 3 : start + 6]]
        for start in range(0, len(values), 6)
    ]

    def to_csv_text(file_index, records):
        buffer = io.StringIO()
        quoting = csv.QUOTE_MINIMAL if file_index % 3 else csv.QUOTE_ALL
        csv.writer(
            buffer, lineterminator="\n" if file_index % 2 else "\r\n", quoting=quoting
        ).writerows(records)
        return buffer.getvalue()

    parsed = transform(
        markup.split_csv_records("x"),
        lambda record: transform(markup.split_csv_fields(record), markup.csv_value),
    )
    assert (
        evaluate(spark, parsed, [to_csv_text(*file) for file in enumerate(files)])
        == files
    )
