"""Personal data in texts, against plain patterns and hand-worked scores. All addresses and numbers are made up for the tests."""

import random
import re

import pytest

from promolens.llm.personal import ALWAYS, find_personal_data, luhn, mod_97, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The always reported kinds by backtracking patterns, one match after the other."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]
            if fits:
                found.append((kind, *m.span()))
    return found


def always(text):
    return [s[:3] for s in personal_spans(text) if s[0] in ALWAYS]


def test_always_reported_kinds_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "x.y", ".", "-", "_", "+", "1", "27", "255", "256", "4111111111111111", "4111 1111 1111 1111", " ", "  ", "é", "(", ")", "0", "555-0199", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert always(text) == plain_spans(text), text


@pytest.mark.parametrize("text", [
    "a@b.c_x@y.com", "@a.b@c.d", "a@b@c.d", "a@-.-@b.c", "1.2.3.4.5.6.7.8", "0001.2.3.4", "1.2.3.256.1.1.1", "+1 (269) 555-5822.", "+12 34", "4111-1111-1111-1111-", "4111  1111111111111"])
def test_edges_of_matches(text):
    assert always(text) == plain_spans(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "a@" * 700_000, "1." * 700_000, "1 " * 700_000, "+1((" * 400_000, "a@b.c " * 200_000):
        personal_spans(text)


def test_check_digits():
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765431")


def test_context_decides_ambiguous_shapes():
    kinds = lambda text: [s[0] for s in personal_spans(text)]
    assert kinds("call 0171 555 0123 now") == ["local_phone"] and kinds("order 0171 555 0123 now") == []
    assert kinds("SSN 219-09-9999") == ["identity"] and kinds("part 219-09-9999") == [] and kinds("SSN 000-09-9999") == []
    assert kinds("pay GB82 WEST 1234 5698 7654 32 today") == ["iban"] and kinds("pay GB82 WEST 1234 5698 7654 31 today") == []
    near, far = personal_spans("visa 4111111111111111")[0], personal_spans("order 4111111111111111")[0]
    assert near[3] > 0.8 > far[3]
    assert kinds("phone +44 0171 555 0123") == ["phone"]


def test_every_row_is_answered(spark):
    rows = [(1, None, "p"), (1, "", "q"), (None, "mail a@b.org", "r"), (2, "é a@b.org, a@b.org", None), (2, "é a@b.org, a@b.org", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.id or 0, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_personal_data(docs).collect())
    twice = [("email", 2, 9), ("email", 11, 18)]
    assert got == [(0, [("email", 5, 12)]), (1, []), (1, []), (2, twice), (2, twice)]
    assert find_personal_data(docs.limit(0)).count() == 0
