"""Text rules against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refresco.functions.text import WHITE_SPACE_CHARS, normalize_text, parse_date, parse_integer

# Letters, accents, digits, signs and separators seen in raw lines, plus every
# white-space character and two control characters that are not white space.
ALPHABET = "aZñÁé09-+/.,x " + WHITE_SPACE_CHARS + "\u001c\u200b"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _normalize(text):
    if text is None:
        return None
    out = "".join(" " if ch in WHITE_SPACE_CHARS else ch for ch in text)
    out = re.sub(" {2,}", " ", out).strip(" ")
    return out or None


def _parse_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def _parse_date(text):
    if text is None:
        return None
    for shape, layout in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")):
        if re.fullmatch(shape, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, layout).date()
            except ValueError:
                continue
    return None


def _run(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", column(F.col("s")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=150))
def test_white_space_folding(spark, values):
    assert _run(spark, values, normalize_text) == [_normalize(v) for v in values]


integers = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.integers(min_value=0, max_value=999).map(lambda n: f"00{n}"),
    st.sampled_from(["", "+", "-", "2.5", "1,5", "1e3", "x", "N/A", "+7", "-0", "2147483648", "-2147483648"]),
    st.text(alphabet="0123456789+-.e ", max_size=6),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), integers), min_size=1, max_size=150))
def test_strict_integer_parse(spark, values):
    assert _run(spark, values, lambda c: parse_integer(c, T.IntegerType())) == [_parse_int(v) for v in values]


days = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31))
date_texts = st.one_of(
    days.map(lambda d: d.isoformat()),
    days.map(lambda d: d.strftime("%d/%m/%Y")),
    days.map(lambda d: d.strftime("%m/%d/%Y")),
    days.map(lambda d: d.strftime("%Y%m%d")),
    st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.sampled_from(["ayer", "2024-2-3", "2024-02-30", "31/02/2024", "", "2024-01-01 "]),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_texts), min_size=1, max_size=150))
def test_date_parse_takes_first_real_day(spark, values):
    assert _run(spark, values, parse_date) == [_parse_date(v) for v in values]
