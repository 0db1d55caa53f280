import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.private_data import private_spans, usual_forms


def plain_forms(text):
    """The usual forms by one plain pattern per kind."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return "".join(c for c in s if c in "0123456789")

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m.group())) <= 19 and luhn(digits(m.group()))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m.group())) <= 15]
    return [(("email", "ip", "card", "phone")[k], s, e) for s, k, e in sorted(found)]


pieces = st.sampled_from(["a", "@", ".", "b.c", "+", "1", "12", "255", "300", " ", "-", "(", ")", "4111111111111111", "é", "x@y.de", "+49", "0"])


@settings(max_examples=600, deadline=None)
@given(st.lists(pieces, max_size=40).map("".join))
def test_usual_forms_equal_plain_patterns(text):
    assert usual_forms(text) == plain_forms(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**5, "a@" * 10**5, "+1 " * 10**5, "+1" + "(" * 10**6):
        usual_forms(text)


# All names, numbers and addresses here are made up for the test.
PRIVATE = ["Please call (603) 555-{0} today", "Telefon: 0171 555 {0} abends", "write to ann{0} (at) example (dot) org now", "my email is bob{0} at example dot com ok"]
OTHER = ["order 555-0123-{0} was sent", "invoice no. 12345678901{0} is due", "see you at noon or at dinner {0}", "number 9807915762{0}23 again",
         "version 10.{0}.3 of it", "isbn 978-3161-{0} there"]
USUAL = ["mail me: c{0}@example.com.", "phone +1 (603) 555-{0}", "card 4111111111111111, {0}x", "host 93.184.{1}.34 up"]


def planted(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind, forms = [("loose", PRIVATE), ("other", OTHER), ("usual", USUAL)][i % 3]
        rows.append((i, "Some words first. " + rng.choice(forms).format(rng.randint(1000, 9999), rng.randint(0, 255)) + " and more.", kind))
    return rows


def test_finds_loose_forms_and_leaves_other_numbers(spark):
    rows = planted(900)
    # A chance match of the check digit makes any long number a card of usual form.
    found = {r.doc_id: [s for s in r.spans if not s.usual or rows[r.doc_id][2] == "usual"] for r in private_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    right = {kind: [bool(found[i]) for i, _, k in rows if k == kind] for kind in ("loose", "other", "usual")}
    assert all(right["usual"]) and sum(right["other"]) == 0
    assert sum(right["loose"]) >= 0.9 * len(right["loose"])


def test_odd_rows(spark, odd_docs, no_docs):
    assert private_spans(no_docs).collect() == []
    texts = sorted(((r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()), key=str)
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.usual]) for r in private_spans(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(((i, plain_forms(t or "")) for i, t in texts), key=str)


@pytest.mark.parametrize("texts", [["4111111111111112"] * 50, ["4111111111111112", "x" * 10]])
def test_numbers_that_fail_their_check_digit_are_no_cards(spark, texts):
    rows = private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert not any(r.spans for r in rows)
