"""Compare column functions with plain Python on synthetic and deliberately malformed text."""

import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from matchlake.frames import create_small_df
from matchlake.functions import dates, masking, minutes, numbers
from matchlake.functions.text import fold_name


def evaluate(spark, column_fn, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text STRING").repartition(
        4
    )
    table = df.select("text", column_fn(col("text"))).toArrow()
    return dict(zip(*(column.to_pylist() for column in table.columns)))


def assert_cases(spark, column_fn, cases: dict):
    assert evaluate(spark, column_fn, cases) == cases


def normalize_name(name):
    if name.strip() in {"", "-", "nan", "None", "null"}:
        return None
    ascii_chars = filter(str.isascii, unicodedata.normalize("NFKD", name))
    return " ".join("".join(ascii_chars).split()).upper()


def test_fold_name_matches_known_examples(spark):
    cases = {
        " São   Paulo ": "SAO PAULO",
        "Sa\u0303o\u00a0Paulo": "SAO PAULO",
        "ﬁm 1º": "FIM 1O",
    }
    assert_cases(
        spark,
        fold_name,
        cases | {"nan": None, "\t-": None, "NaN": "NAN", "ß": "", None: None},
    )


def test_fold_name_matches_nfkd_for_every_assigned_character(spark):
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    names = [f"a{character}b" for character in assigned[:1000]]
    names += [
        "x".join(assigned[start : start + 50]) for start in range(0, len(assigned), 50)
    ]
    assert_cases(spark, fold_name, {name: normalize_name(name) for name in names})


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aÉn- \t\x1f\x85\u00a0\u0301\u2028ﬁß´𝓐"), min_size=50))
def test_fold_name_handles_mixed_whitespace(spark, names):
    assert_cases(spark, fold_name, {name: normalize_name(name) for name in names})


def test_scores_parse_as_strict_integers(spark):
    invalid_inputs = [
        "",
        "-",
        ":",
        "2.0",
        "1e1",
        "W.O.",
        "2147483648",
        "٣",
        "1\x00",
        None,
    ]
    valid_cases = {
        "0": 0,
        "9": 9,
        " 2 ": 2,
        "+2": 2,
        "-1": -1,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    assert_cases(spark, numbers.score, valid_cases | dict.fromkeys(invalid_inputs))


def test_lenient_number_accepts_percent_signs_and_decimal_commas(spark):
    invalid_inputs = [
        "1.234,5",
        "None",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "",
        None,
    ]
    valid_cases = {
        "55%": 55.0,
        "50,5%": 50.5,
        " -1e3 ": -1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e308": 1e308,
    }
    assert_cases(
        spark, numbers.lenient_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_statistic_digits_accepts_only_plain_decimals(spark):
    assert_cases(
        spark,
        numbers.statistic_digits,
        {" 55 %": "55", "1.5": "1.5", "50,5": None, "1e3": None},
    )


def test_ratios_round_half_up_exactly(spark):
    pairs = list(product(range(-210, 211), (1, 3, 8, 40, 200, 201, 10**12)))
    df = create_small_df(spark, pairs, "total BIGINT, count BIGINT")
    ratio = numbers.rounded_ratio(col("total"), col("count"))
    for total, count, actual in df.withColumn("ratio", ratio).collect():
        assert actual == float(
            (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_day_first_date_parses_only_valid_dates(spark):
    years = {"00": 2000, "68": 2068, "69": 1969, "99": 1999, "1900": 1900, "2024": 2024}
    cases = dict.fromkeys(
        ["1/1/024", " 1/1/24", "1/1/24\n", "2024-01-01", "1/1/0000", "", None]
    )
    for day, month, year in product(range(33), range(14), years):
        try:
            expected = date(years[year], month, day)
        except ValueError:
            expected = None
        cases[f"{day}/{month}/{year}"] = cases[f"{day:02}/{month:02}/{year}"] = expected
    assert_cases(spark, dates.day_first_date, cases)


def test_audit_timestamps_parse_strictly_as_utc(spark):
    valid_cases = {
        "2025-03-01T10:00:00.5": datetime.fromisoformat("2025-03-01T10:00:00.500+00:00")
    }
    invalid_inputs = [
        "2025-03-01",
        "2025-03-01 10:00:00",
        "2025-02-30T10:00:00",
        "2025-03-01T10:00:00Z",
    ]
    assert_cases(spark, dates.utc_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_match_clock_parses_minute_and_added_time(spark):
    texts = [
        f"{prefix}{n}{suffix}"
        for prefix in ("", " 0")
        for n in range(131)
        for suffix in ("'", "+2'")
    ]
    cases = {}
    for text in texts:
        minute_text, added_text = re.match(r" *(\d+)\+?(\d*)", text).groups()
        minute = int(minute_text) if int(minute_text) <= 120 else None
        cases[text] = {"minute": minute, "added": int(added_text or 0)}
    assert_cases(
        spark, minutes.match_clock, cases | {"?": {"minute": None, "added": 0}}
    )


def test_masking_hides_original_length(spark):
    assert_cases(
        spark,
        masking.masked,
        {"Ana": "A***", "𝓐": "𝓐***", " x": " ***", "": None, None: None},
    )
