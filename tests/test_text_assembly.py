"""Assembling recogniser pages into text, and the stand-in recogniser."""

from __future__ import annotations

import sys
import time

from ledgerlens import schemas
from ledgerlens.operators import ocr


def _responses(spark, rows):
    schema = "operation_id string, document_path string, polled_at timestamp_ntz, status string, pages " + (
        schemas.PAGES.simpleString()
    )
    return spark.createDataFrame(rows, schema)


def _pages(*pages):
    return None if pages == (None,) else [None if p is None else {"lines": [{"text": t} for t in p]} for p in pages]


def test_assembly_cases(spark):
    rows = [
        ("a1", "d", None, "succeeded", _pages(["a", "b"], ["c"])),
        ("a2", "d", None, "succeeded", _pages(["a"], [], None, ["c"])),
        ("a3", "d", None, "succeeded", []),
        ("a4", "d", None, "failed", _pages(["a"])),
        ("a5", "d", None, "failed", None),
        ("a6", "d", None, "succeeded", [{"lines": None}, {"lines": [{"text": None}, {"text": " x "}]}]),
        ("a7", "d", None, "Succeeded", _pages(["a"])),
    ]
    got = {r["operation_id"]: r["t"] for r in _responses(spark, rows).select(
        "operation_id", ocr.assembled_text().alias("t")).collect()}
    assert got == {"a1": "a\nb\nc\n", "a2": "a\nc\n", "a3": "", "a4": "", "a5": "", "a6": " x \n", "a7": ""}


class Malformed:
    """A recogniser whose answer depends on the document; most are not in the agreed shape."""

    ANSWERS = {
        b"none": ("succeeded", None),
        b"number": ("succeeded", [[1]]),
        b"text": ("succeeded", ["abc"]),
        b"surrogate": ("succeeded", [["\ud800"]]),
        b"short": ("succeeded",),
        b"status": (None, []),
        b"good": ("succeeded", [["a", "b"]]),
    }

    def __call__(self, content):
        return self.ANSWERS[bytes(content)]
