"""Property tests: exact rounding of means and the typing rules for date and value text,
checked against plain-Python statements of the same rules on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlab.functions import int_value, obs_date, round_half_up_ratio


def half_up(s: int, n: int, digits: int = 2):
    if n == 0:
        return None
    q = Fraction(s, n) * 10**digits
    magnitude = int(abs(q) + Fraction(1, 2))
    return (magnitude if q >= 0 else -magnitude) / 10**digits


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6)), min_size=1, max_size=300))
def test_round_half_up_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("s"), F.col("n"))).collect()]
    assert got == [half_up(s, n) for s, n in pairs]


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text) or text.startswith("0000"):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def python_int(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


date_text = st.one_of(
    st.none(),
    st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: f"{d.year:04d}{d.month:02d}{d.day:02d}"),
    st.from_regex(r"\A[0-9]{8}\Z"),
    st.from_regex(r"\A[0-9 +\-.]{6,10}\Z"),
)
value_text = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33).map(str),
    st.from_regex(r"\A-?[0-9]{1,4}(\.[0-9])?\Z"),
    st.from_regex(r"\A[ +\-0-9a-z]{0,6}\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(date_text, value_text), min_size=1, max_size=300))
def test_typing_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "d string, v string")
    got = [tuple(r) for r in df.select(obs_date("d"), int_value("v")).collect()]
    assert got == [(python_date(d), python_int(v)) for d, v in rows]
