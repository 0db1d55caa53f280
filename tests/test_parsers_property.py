"""The strict parsers agree with a plain Python statement of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions import parse_iso_date, parse_plain_amount, normalize_status
from orderlens.functions.parse import is_nonzero_amount

_AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def want_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if _AMOUNT.fullmatch(t) else None


def want_date(text):
    if text is None or not _DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


amount_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,6}(\.[0-9]{1,3})?[ ]{0,2}\Z"),
    st.text(alphabet="0123456789.,-+$ \tna/e\n", max_size=10),
)
date_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.text(alphabet="0123456789-/ T\n", max_size=12),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(amount_texts, date_texts), min_size=1, max_size=40))
def test_parsers_match_python_rules(spark, rows):
    df = spark.createDataFrame(rows, "amount string, d string")
    got = df.select(parse_plain_amount(df.amount).alias("a"), parse_iso_date(df.d).alias("d"),
                    is_nonzero_amount(df.amount).alias("nz")).collect()
    for (amount, d), r in zip(rows, got):
        assert r.a == want_amount(amount)
        assert r.d == want_date(d)
        assert r.nz == (want_amount(amount) not in (None, 0.0))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t CcOoMmPpLlEeTtDd", max_size=12)),
                min_size=1, max_size=30))
def test_status_normalization_matches_python_rules(spark, statuses):
    df = spark.createDataFrame([(s,) for s in statuses], "status string")
    got = [r.s for r in df.select(normalize_status(df.status).alias("s")).collect()]
    assert got == [None if s is None else s.strip(" ").lower() for s in statuses]
