"""Find secrets in text: known forms, and strings that compress as badly as random ones.

Known forms are assignments to a secret-looking name (``assign``), access key
ids (``access``) and long hexadecimal strings (``hex``). A further kind,
``novel``, comes from compression: a string that follows a sensitive word is
compressed with zstandard after the text around it, with a compressor primed
with common code words and identifiers. A word or a repeated name costs few
further bytes; a random key costs nearly all of its length and is reported. Long
random keys cost less for each character, so they are measured against a random
string of the same length and alphabet.

Null and empty texts have no spans; texts of any length are scanned whole.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickindex.llm.lazy import Lazy
from clickindex.llm.spans import ordered_spans, scan_column, span_report
from clickindex.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Words after which a random string is likely to be a credential.
SENSITIVE = (
    "password", "passwd", "passphrase", "secret", "token", "credential", "private_key", "access_key", "api_key",
    "apikey", "authorization", "bearer", "signature",
)
#: Parts of these words; a text without any of them needs no search.
_STEMS = ("pass", "secret", "token", "credential", "key", "authorization", "bearer", "signature")
_ASSIGNED = r"(?=[\"'\x20]{0,3}[:=])"
#: A sensitive word and the value, which may have dotted parts. Up to two further words ("secret access key")
#: may stand between them before a colon or an equals sign; in running text they would announce anything.
_CANDIDATE = re.compile(
    rf"(?ai:{'|'.join(SENSITIVE).replace('_', '[_ -]?')}|(?<![a-z])pass{_ASSIGNED})(?ai:(?:[_\x20-][a-z]{{1,12}}){{1,2}}{_ASSIGNED})?"
    r"[^A-Za-z0-9\n]{1,8}(?ai:is\x20|basic\x20|bearer\x20)?([A-Za-z0-9+/_=~-][A-Za-z0-9+/_=~.-]{14,}[A-Za-z0-9+/_=~-])"
)

#: Common code words and identifiers with which the compressor is primed.
CODE_WORDS = (
    "import from return function class public private static void string integer boolean default undefined "
    "true false null none self this const config configuration settings environment variable value example "
    "username password passphrase secret token access_key api_key private_key client_id client_secret "
    "authorization bearer basic header request response session cookie signature certificate "
    "localhost development production staging testing placeholder changeme your_password_here "
    "your_api_key_here replace_with_your_token abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)
#: Code points before a candidate that count as its surroundings.
CONTEXT = 512
#: Least further bytes for each character of a candidate that is reported.
NOVELTY = 0.8
#: Or least share of the further bytes that a random string of the same length and alphabet costs.
RANDOM_SHARE = 0.88
#: The alphabet of a string is the first of these that holds all its letters and digits.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
)


@Lazy
def _compressor():
    import zstandard

    words = zstandard.ZstdCompressionDict(CODE_WORDS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)


def novelty(before: str, candidate: str) -> float:
    """Further compressed bytes that ``candidate`` costs after ``before``, for each of its characters."""
    compress = _compressor().compress
    known = before.encode("utf-8", "replace")
    return (len(compress(known + candidate.encode())) - len(compress(known))) / len(candidate)


def is_novel(before: str, candidate: str) -> bool:
    """Whether ``candidate`` compresses as badly after ``before`` as a random string."""
    cost = novelty(before, candidate)
    if cost >= NOVELTY:
        return True
    used = {c for c in candidate if c.isalnum()}
    alphabet = next(a for a in ALPHABETS if used.issubset(a))
    rival = "".join(random.Random(len(candidate)).choices(alphabet, k=len(candidate)))
    return cost >= RANDOM_SHARE * novelty(before, rival)


def secret_spans(text: str) -> list[dict]:
    """All secrets of one text."""
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if any(stem in folded for stem in _STEMS):
        known = [(start, end) for _, start, end in found]
        for m in _CANDIDATE.finditer(text):
            start, end = m.span(1)
            mixed = re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])
            if mixed and not any(s < end and start < e for s, e in known):
                if is_novel(text[max(0, start - CONTEXT) : start], m[1]):
                    found.append(("novel", start, end))
    return ordered_spans(found, KINDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row; other columns are left out.

    Repeated rows give repeated results, and a null id stays null.
    """
    return docs.select(F.col(id_col).alias("doc_id"), scan_column(F.col(text_col), secret_spans).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the known forms, and all spans."""
    return span_report(find_secrets(read_table(spark, tables_dir, "documents")), BASE_KINDS)
