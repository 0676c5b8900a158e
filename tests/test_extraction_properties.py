"""Extraction agrees with a direct reading of each field's definition on random texts."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.text import WHITESPACE
from ledgerlens.operators.extract import invoice_features

PIECES = [
    "a", "B", "é", "İ", "Σ", "@", "-", ".", ",", ":", "0", "5", "9", "٣", "१", "IBAN ", "IBAN", "iban ",
    "416-555-0100", "x@y", " ", "\t", "\n", "\r", "\r\n", " ", " ", "　", "\u0085", "\x1c",
]


def _vendor_name(text):
    starts = [0] + [i + 1 for i, c in enumerate(text) if c == "\n"]
    for s in starts:
        end = s
        while end < len(text) and text[end] not in "\n\r":
            end += 1
        if end > s:
            return text[s:end]
    return None


def _is_digit(c):
    return unicodedata.category(c) == "Nd"


def _phone(text):
    for i in range(len(text) - 11):
        w = text[i:i + 12]
        if w[3] == "-" and w[7] == "-" and all(_is_digit(c) for j, c in enumerate(w) if j not in (3, 7)):
            return w
    return None


def _email(text):
    token = []
    for c in text + " ":
        if c in WHITESPACE:
            t = "".join(token)
            if "@" in t[1:-1]:
                return t
            token = []
        else:
            token.append(c)
    return None


def _account(text):
    i = text.find("IBAN ")
    while i >= 0:
        j = i + 5
        k = j
        while k < len(text) and _is_digit(text[k]):
            k += 1
        if k > j:
            return text[j:k]
        i = text.find("IBAN ", i + 1)
    return None


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=300, max_size=300))
def test_random_texts(spark, texts):
    rows = [(str(i), t) for i, t in enumerate(texts)]
    got = {r["doc_path"]: r for r in invoice_features(spark.createDataFrame(rows, "doc_path string, text string")).collect()}
    for key, text in rows:
        r = got[key]
        assert r["vendor_name"] == _vendor_name(text), repr(text)
        assert r["phone_number"] == _phone(text), repr(text)
        assert r["email"] == _email(text), repr(text)
        assert r["bank_account"] == _account(text), repr(text)
