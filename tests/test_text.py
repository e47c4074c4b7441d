import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.text import WHITESPACE, strip_ws, title_case

CASES = [
    "T-LIGHT", "KID'S 3d", "CRÈME brûlée", " kid's 3d t-light ", "", "123abc", "o'neil-SMITH", "ÉCOLE été",
    "a\tb", "x_y z", "DOG'S  DAY",
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_matches_python(spark):
    assert _apply(spark, CASES, title_case) == [c.title() for c in CASES]


def test_title_case_null(spark):
    assert _apply(spark, [None], title_case) == [None]


def test_strip_matches_python(spark):
    values = [WHITESPACE + "a b" + WHITESPACE, "\xa0x\t", "   ", "y", None]
    expected = [v.strip() if v is not None else None for v in values]
    assert _apply(spark, values, strip_ws) == expected


def test_whitespace_set_is_pythons():
    assert sorted(WHITESPACE) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé'- 3\tÀxY")), max_size=12), min_size=1, max_size=8))
def test_title_and_strip_property(spark, values):
    got = _apply(spark, values, lambda c: title_case(strip_ws(c)))
    assert got == [v.strip().title() for v in values]


@pytest.mark.parametrize("value", ["ß"])
def test_known_difference_sharp_s(spark, value):
    # Java upper-cases a word-initial sharp s to "SS" where Python gives "Ss".
    assert _apply(spark, [value], title_case) == ["SS"]
