"""Test column expressions on edge-case inputs."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, pmod, xxhash64

from ebbline.functions import arithmetic, draws, labels, parsing
from ebbline.operators.frames import create_small_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


PARSING_CASES = {
    parsing.code: {
        "9000.0": "9000",
        "9000.0.0": "9000.0",
        "9000.00": "9000.00",
        "007": "007",
        ".0": "",
        None: None,
    },
    parsing.number: {
        "-12.50": -12.5,
        "007": 7.0,
        **dict.fromkeys(
            [
                "1e3",
                "+1",
                ".5",
                "5.",
                " 5",
                "5\n",
                "1 250,500",
                "NaN",
                "Infinity",
                "5d",
                "",
                "٣",
                None,
            ]
        ),
    },
    parsing.year: {
        "1207": 1207,
        "2261.0": 2261,
        "0000": 0,
        **dict.fromkeys(["2262", "198", "19800", "1980 ", None]),
    },
    parsing.day: {
        "20200229": date(2020, 2, 29),
        "16780101.0": date(1678, 1, 1),
        "22611231": date(2261, 12, 31),
        **dict.fromkeys(
            [
                "20210229",
                "20201301",
                "20200100",
                "16771231",
                "99991231",
                "0",
                "1160930",
                "2020-01-01",
            ]
        ),
    },
    parsing.legacy_day: {
        "1160930.0": date(2016, 9, 30),
        "1000229": date(2000, 2, 29),
        "20110228": date(2011, 2, 28),
        **dict.fromkeys(["-19000000", "0", "1131332", "2160930", "1160930.00", None]),
    },
    parsing.missing_as_null: {
        "": None,
        "NULL": None,
        "nan": None,
        "null": "null",
        "NaN": "NaN",
        " ": " ",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSING_CASES, ids=lambda parse: parse.__name__)
def test_parsers_require_exact_format_match(spark, parse, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, parse, PARSING_CASES[parse]) == PARSING_CASES[parse]


def test_replace_word_matches_whole_words_only(spark):
    expected = {
        "a.b a.B,A.B": "X X,X",
        "(a.b)": "(X)",
        **{text: text for text in ["axb", "a.bc", "éa.b", "a.b_", "1a.b", "a.b٣"]},
    }
    assert (
        evaluate(spark, lambda text: labels.replace_word(text, "A.B", "X"), expected)
        == expected
    )


def test_format_id_zero_pads_without_truncating(spark):
    expected = {7: "BR07", 42: "BR42", 140: "BR140"}
    assert (
        evaluate(
            spark, lambda number: labels.format_id("BR", number, 2), expected, "long"
        )
        == expected
    )


def test_bucket_upper_bound_is_inclusive(spark):
    expected = {-1: "young", 30: "young", 31: "old", None: "unknown"}
    buckets = {30: "young", math.inf: "old"}
    assert (
        evaluate(
            spark,
            lambda age: labels.bucketise(age, buckets, "unknown"),
            expected,
            "int",
        )
        == expected
    )


def test_stable_sum_is_order_independent(spark):
    amounts_df = spark.range(20_000).select(
        (pmod(xxhash64("id"), 10**9) / 1000 - 1e5).alias("amount")
    )
    coarse, fine = arithmetic.split_for_stable_sum(col("amount"))
    totals = {
        amounts_df.repartition(num_partitions)
        .agg(F.sum(coarse) + F.sum(fine))
        .first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {math.fsum(row.amount for row in amounts_df.collect())}


def test_random_fractions_are_uniform_and_uncorrelated_across_streams(spark):
    first = draws.random_fraction(1, "first", "id")
    second = draws.random_fraction(1, "second", "id")
    minimum, maximum, mean, correlation = (
        spark.range(50_000)
        .agg(F.min(first), F.max(first), avg(first), corr(first, second))
        .first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)
