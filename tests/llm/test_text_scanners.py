"""Personal data, secrets and text statistics against plain patterns and counts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickindex.llm import personal_data, secrets
from clickindex.llm.spans import span_report
from clickindex.llm.text_stats import STATS, batch_stats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_personal(text: str) -> set[tuple]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {(kind, *m.span()) for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m)}


def plain_secrets(text: str) -> set[tuple]:
    name = r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    assign = name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return (
        {("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 8}
        | {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16}
        | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32}
    )


def found(spans: list[dict], kinds: tuple[str, ...]) -> set[tuple]:
    return {(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in kinds}


# Pieces of made-up personal data and credentials.
PERSONAL = st.lists(st.sampled_from([*"1249.@a+ -()é\n", "b.cd", "255", "4111 1111 1111 1111", "10.0.0.1"]), max_size=25).map("".join)
SECRET = st.lists(
    st.sampled_from(["ToKen", "secret", "api_key", "apikey", "=", ": ", '"', "K", "AKIA", "ABCD1234EFGH", "0123456789abcdef", "g", "x.y/", "ſ"]),
    max_size=12,
).map("".join)


@settings(max_examples=1000, deadline=None)
@given(PERSONAL)
def test_personal_base_kinds_equal_plain_patterns(text):
    assert found(personal_data.personal_spans(text), personal_data.BASE_KINDS) == plain_personal(text)


@settings(max_examples=1000, deadline=None)
@given(SECRET)
def test_secret_base_kinds_equal_plain_patterns(text):
    assert found(secrets.secret_spans(text), secrets.BASE_KINDS) == plain_secrets(text)


def test_further_personal_kinds():
    # Made-up identifiers; the IBAN is the one printed in the standard's examples.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, ftp://ann:pw@files.example.com/x, see https://example.com/a"
    kinds = {s["kind"]: text[s["start"] : s["end"]] for s in personal_data.personal_spans(text)}
    assert kinds["account"] == "GB82 WEST 1234 5698 7654 32" and kinds["login"] == "ftp://ann:pw@files.example.com"


def test_account_numbers_in_common_spellings():
    # Made-up identifiers; the IBAN is the one printed in the standard's examples.
    cases = {
        "Social Security Number: 123-45-6789": "123-45-6789",
        "Account Number: 12345678": "12345678",
        "ACCT NO. 12345678": "12345678",
        "\u0130 IBAN GB82 WEST 1234 5698 7654 32 BIC NWBKGB2L": "GB82 WEST 1234 5698 7654 32",
        "Iban: GB82WEST12345698765432 2024": "GB82WEST12345698765432",
        "account number is 12345678": "12345678",
        "account-number: 12345678": "12345678",
        "SSN 123 45 6789": "123 45 6789",
        "Account Number: 1234-5678-9012": "1234-5678-9012",
    }
    for text, number in cases.items():
        assert [text[s["start"] : s["end"]] for s in personal_data.personal_spans(text) if s["kind"] == "account"] == [number]


def test_words_that_contain_a_cue_and_dates_are_no_accounts():
    for text in ("Taliban 20010911", "account 2024-01-02", "account 2001-2005", "accounts 12345678"):
        assert personal_data.personal_spans(text) == []


def test_secrets_after_common_names():
    # Made-up random keys, alone and as a token of three dotted parts.
    rng = random.Random(5)
    key, *parts = ("".join(rng.choices(string.ascii_letters + string.digits, k=k)) for k in (40, 36, 90, 43))
    for before, value, after in [
        ("SECRET_KEY = '", key, "'"), ("secret_key: ", key, ""), ("private key: ", key, "\n"), ("DB_PASS=", key, ""),
        ("aws_secret_access_key = ", key, ""), ("Authorization: Bearer ", ".".join(parts), "."),
    ]:
        spans = secrets.secret_spans(before + value + after)
        assert spans == [{"kind": "novel", "start": len(before), "end": len(before + value)}], before
    for text in ("pass the salt and-pepper-to-table-12", "the secret of the well-known-author-of-1984", "passing key: figures-for-2024-and-2025"):
        assert secrets.secret_spans(text) == []


def test_random_strings_are_novel_and_placeholders_are_not():
    # A made-up random key, and a placeholder.
    assert [s["kind"] for s in secrets.secret_spans("credential is Zk3vQ9xT7Lm2Rw8YbN4c")] == ["novel"]
    assert secrets.secret_spans("credential is your_api_key_here1") == []


def test_long_random_strings_are_novel_and_long_names_are_not():
    # Made-up random keys, and a long name of made-up words.
    rng = random.Random(3)
    for alphabet, length in ((string.ascii_letters + string.digits + "+/", 2048), ("0123456789ABCDEF", 256)):
        for _ in range(20):
            text = "private_key: " + "".join(rng.choices(alphabet, k=length)) + "\n"
            assert secrets.secret_spans(text) == [{"kind": "novel", "start": 13, "end": 13 + length}]
    words = ["".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(40)]
    assert secrets.secret_spans("credential: " + "_".join(rng.choices(words, k=150)) + "_1") == []


def test_null_empty_and_very_long_texts(spark):
    long = "word " * 400_000 + "ann@example.com"
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, long, 0), (1, None, 0)], "doc_id long, text string, spans int")
    got = span_report(personal_data.find_personal_data(rows), personal_data.BASE_KINDS).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in got) == [(0, 1, "email:2000000:2000015"), (1, 0, ""), (1, 0, ""), (2, 0, "")]
    assert span_report(secrets.find_secrets(rows.limit(0)), secrets.BASE_KINDS).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("ab#é\n\t \x0b "), max_size=40), max_size=5))
def test_statistics_equal_plain_counts(texts):
    got = batch_stats(pa.array(texts, pa.string())).to_pylist()
    for row, text in zip(got, texts):
        text = text or ""
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(again))
        assert tuple(row[name] for name in STATS[:5]) == expected
        assert row["n_distinct_words"] == len(set(words))
