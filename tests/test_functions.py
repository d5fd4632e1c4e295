"""Tests for tokenization, noise term detection, page field parsing and snippets."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from pagesift.functions import fields, text
from pagesift.functions.snippets import SnippetStyle, excerpt


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return {
        row.value: row.result for row in df.withColumn("result", expression).collect()
    }


def test_words_splits_on_ascii_whitespace_only(spark):
    expected = {None: [], "": [], " \t\r\n": [], " a  B\tc\r\nd ": ["a", "B", "c", "d"]}
    expected |= {"a\u3000b\xa0c": ["a\u3000b\xa0c"]}
    assert evaluate_expression(spark, text.words("value"), expected) == expected


def test_word_counts_handles_very_long_page(spark):
    words = [f"w{i * i % 20_011}" for i in range(200_000)]
    [counts] = evaluate_expression(
        spark, text.word_counts("value"), [" ".join(words)]
    ).values()
    assert dict(map(tuple, counts)) == Counter(words)


def test_noise_reasons(spark):
    expected = {
        **dict.fromkeys(["2015", "１２", "7", ""], "digits"),
        **dict.fromkeys(["v1.5", "end.", "."], "dot"),
        **dict.fromkeys(["x", "的", "🍃"], "single"),
        **dict.fromkeys(["apple", "Apple", "9月", "电影", "-5", "2,500", "12\u2028"]),
    }
    assert evaluate_expression(spark, text.noise_reason("value"), expected) == expected


def test_parse_integer_is_strict(spark):
    expected = {"007": 7, "+7": 7, "-0": 0, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [str(2**63), " 7", "7 ", "7.0", "1e3", "７", "", "+", "7L", None]
    )
    assert (
        evaluate_expression(spark, fields.parse_integer(col("value")), expected)
        == expected
    )


def test_date_parts_are_parsed_independently_without_calendar_validation(spark):
    expected = {
        "2015-07-30": [2015, 7, 30],
        "2015-8-1": [2015, 8, 1],
        "2015-13-45": [2015, 13, 45],
        "2015-07": [2015, 7, None],
        "2015-07-03 10:00": [2015, 7, None],
        "2015/07/03": [None, None, None],
        None: [None, None, None],
    }
    assert (
        evaluate_expression(
            spark, array(*fields.parse_date_parts("value").values()), expected
        )
        == expected
    )


def test_parse_date_returns_null_for_invalid_dates(spark):
    expected = {
        "2024-2-29": date(2024, 2, 29),
        "2023-2-29": None,
        "0-1-1": None,
        "10000-1-1": None,
        "2024-3": None,
    }
    assert evaluate_expression(spark, fields.parse_date("value"), expected) == expected


def test_site_extracts_host_from_url(spark):
    expected = {
        "HTTP://A.Example:80/x": "a.example",
        "a.example?q": "a.example",
        "x://É.y#z": "É.y",
    }
    expected |= {None: "", "://": ""}
    assert evaluate_expression(spark, fields.site("value"), expected) == expected


def cut(spark, length, keyword_positions, style=SnippetStyle()):
    body = " ".join(f"t{position}" for position in range(length))
    keywords = lit([f"t{position}" for position in keyword_positions])
    return evaluate_expression(
        spark, excerpt(text.words("value"), keywords, style), [body]
    )[body]


@pytest.mark.parametrize(
    ("length", "keywords", "ranges", "ellipses"),
    [
        (4, [0], [(0, 3)], 0),
        (300, [299], [(224, 299)], 0),
        (300, [100], [(25, 164)], 0),
        (300, [60, 50, 50], [(13, 97)], 0),
        (300, [10, 200], [(0, 47), (163, 237)], 1),
        (300, [50, 200], [(13, 87), (163, 227)], 1),
        (300, [0, 76], [(0, 37), (39, 113)], 0),
        (300, [0, 77], [(0, 37), (40, 114)], 1),
        (300, [999], [], 0),
    ],
)
def test_snippet_windows(spark, length, keywords, ranges, ellipses):
    snippet = cut(spark, length, keywords)
    assert snippet.positions == [
        position for first, last in ranges for position in range(first, last + 1)
    ]
    assert snippet.text.count("...") == ellipses
    assert snippet.text.replace("...", "") == "".join(
        f"t{position}" for position in snippet.positions
    )


def test_snippet_style_for_space_separated_text(spark):
    style = SnippetStyle(budget=4, max_words=5, separator=" ", ellipsis="[..]")
    assert cut(spark, 30, [3, 20], style).text == "t2 t3 t4 [..] t19 t20"
