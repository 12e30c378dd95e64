"""Find personal data by anchors that local parsers expand.

One Aho-Corasick pass over a text finds anchors: at-signs, digits, plus signs,
``://`` and words such as "IBAN" that announce an identifier. A small parser for
each kind then expands the anchor to the full stretch and validates it, so the
patterns only run next to an anchor and never over the whole text.

Base kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits
with a valid Luhn digit), ``phone`` (``+`` and 10 to 15 digits). Further kinds:
``login`` (an address that carries a user name or password before the host) and
``account`` (an announced IBAN, social security or account number). Stretches of
one kind never overlap; stretches of different kinds may.

Null and empty texts have no spans; texts of any length are scanned whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.lazy import Lazy
from clickindex.llm.spans import ordered_spans, scan_column, span_report
from clickindex.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

#: Words that announce an identifier, in any mix of capitals.
CUES = ("iban", "account", "acct", "ssn", "social security")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_LOGIN = re.compile(r"://[^\s/@:?#]+(?::[^\s/@?#]*)?@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
_AFTER_CUE = re.compile(r"(?ai:[\x20_-]?(?:number|no\.?|nr\.?))?[\x20:#=]{1,3}(?ai:is[\x20:]{1,2})?")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: An IBAN ends at its country's length, whatever follows; one of an unlisted country, where its characters end.
_IBAN_OF = {c: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}") for c, n in IBAN_LENGTHS.items()}
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}([\x20-])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])")
#: Digits in one run, or three or four groups of four; two groups may be a span of years.
_ACCOUNT = re.compile(r"(?:[0-9]{8,17}|[0-9]{4}(?:-[0-9]{4}){2,3})(?![0-9A-Za-z])")


@Lazy
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    automaton.add_word("://", ("login", 3))
    for cue in CUES:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the two check digits of an IBAN fit the rest."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _small_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _account(text: str, cue_end: int) -> tuple[int, int] | None:
    gap = _AFTER_CUE.match(text, cue_end)
    if gap is None:
        return None
    if (m := _IBAN_OF.get(text[gap.end() : gap.end() + 2], _IBAN).match(text, gap.end())) and passes_iban(m[0]):
        return m.span()
    m = _SSN.match(text, gap.end()) or _ACCOUNT.match(text, gap.end())
    return m.span() if m else None


def personal_spans(text: str) -> list[dict]:
    """All personal data of one text."""
    found = []
    free = dict.fromkeys(KINDS, 0)  # where the next stretch of a kind may start
    for last, (cue, length) in _anchors().iter(text.translate(_LOWER)):  # the same offsets, unlike lower()
        at = last - length + 1
        if cue == "number":
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    free["ip"] = m.end()
                    if all(map(_small_part, m[0].split("."))):
                        found.append(("ip", at, m.end()))
                else:  # no later digit of this run can start an address either
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"] and (m := _CARD.match(text, at)):
                free["card"] = m.end()
                digits = re.sub("[^0-9]", "", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", at, m.end()))
        elif cue == "phone":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                free["phone"] = m.end()
                if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                    found.append(("phone", at, m.end()))
        elif cue == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                free["email"] = m.end()
                found.append(("email", start, m.end()))
        elif cue == "login":
            start = at
            while start > free["login"] and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (m := _LOGIN.match(text, at)):
                free["login"] = m.end()
                found.append(("login", start, m.end()))
        elif last + 1 >= free["account"] and not text[max(at - 1, 0) : at].isalpha() and (span := _account(text, last + 1)):
            free["account"] = span[1]
            found.append(("account", *span))
    return ordered_spans(found, KINDS)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row; other columns are left out.

    Repeated rows give repeated results, and a null id stays null.
    """
    return docs.select(F.col(id_col).alias("doc_id"), scan_column(F.col(text_col), personal_spans).alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the base kinds, and all spans."""
    return span_report(find_personal_data(read_table(spark, tables_dir, "documents")), BASE_KINDS)
