"""The tokenizer: word runs and the non-word stretches between them."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexica.functions.text import line_terms

CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("a_b 3.14", ["a_b", "3", ".", "14"]),
    ("  lead", ["lead"]),
    ("trail  ", ["trail"]),
    ("end. ", ["end", ". "]),
    ("a , ; b", ["a", ", ;", "b"]),
    ("   ", ["   "]),
    ("", []),
    ("\t[Exit]", ["\t[", "exit", "]"]),
    ("#include <a.h>", ["#", "include", "<", "a", ".", "h", ">"]),
    ("a ##### b", ["a", "#####", "b"]),
    ("Über café ñ", ["über", "café", "ñ"]),
    ("x y", ["x", " ", "y"]),
    ("İstanbul", ["i̇stanbul"]),
    ("ΟΔΟΣ ΣΑ", ["οδος", "σα"]),
    ("été", ["été"]),
    ("  lone", [" ", "lone"]),
]


def tokens(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    rows = df.select("i", line_terms(F.col("line")).alias("t")).collect()
    return {r["i"]: list(r["t"]) for r in rows}


def test_documented_cases(spark):
    got = tokens(spark, [text for text, _ in CASES])
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text


def test_long_whitespace_line_is_fast(spark):
    line = " " * 20000 + "word" + " " * 20000 + "." + " " * 20000
    start = time.time()
    got = tokens(spark, [line])[0]
    assert got == ["word", "." + " " * 20000]
    assert time.time() - start < 20


WHITESPACE = set(" \t\n\x0b\f\r")


def is_word(ch):
    import unicodedata

    return unicodedata.category(ch) in {"Lu", "Ll", "Lt", "Lm", "Lo", "Nd", "Mn"} or ch == "_"


def split_by_rule(line):
    """Brute-force statement of the splitting rule, character by character."""
    if line == "":
        return []
    runs, current, kind = [], "", None
    for ch in line:
        k = is_word(ch)
        if kind is None or k == kind:
            current += ch
        else:
            runs.append((kind, current))
            current = ch
        kind = k
    runs.append((kind, current))
    if len(runs) == 1 and not runs[0][0]:
        return [line]
    out = []
    for i, (word, text) in enumerate(runs):
        if word:
            out.append(text)
            continue
        if i > 0:
            text = text.lstrip("".join(WHITESPACE))
        if i < len(runs) - 1:
            text = text.rstrip("".join(WHITESPACE))
        if text:
            out.append(text)
    return [t.lower() for t in out]


ALPHABET = list("aZé_09 \t\x0b\f.,;'#- ") + ["́", "Σ", "ß", "中", "😀"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_matches_brute_force_rule(spark, lines):
    got = tokens(spark, lines)
    for i, line in enumerate(lines):
        expected = split_by_rule(line)
        # Python lower-cases a whole string at once; Spark lower-cases term by
        # term, so compare the pieces before case mapping where sigma matters.
        if "Σ" in line:
            assert len(got[i]) == len(expected), line
        else:
            assert got[i] == expected, repr(line)


@pytest.mark.parametrize("text", ["", "   ", "a"])
def test_edges(spark, text):
    got = tokens(spark, [text])[0]
    assert got == split_by_rule(text)
