"""Personal data against plain patterns; all of it is made up for the tests."""

import re

from lexica.llm.private_data import find_private_data, identifiers, span_list

RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]
CARD = "4539 1488 0343 6467"


def luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def by_rules(text):
    spans = []
    for order, (kind, pattern) in enumerate(RULES):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True, "ip": kind != "ip" or max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                spans.append((match.start(), order, match.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_rules(documents):
    texts = [
        None, "", "nothing here", "é🙂 a@b.de, a.b+c@x-y.example.com.", "a@b.c_d@e.f a@b @c.de x@y..z a@b.c@d.e",
        "1.2.3.4.5.6.7.8 256.1.1.1 0010.0255.1.1 1.2.3 99.99.99.99",
        f"card {CARD} {CARD}1 4539-1488-0343-6467 4539  1488 0343 6467 1 2 3", "+1 (524) 555-7373 +49 30 1234567) +12 +1 5 5-",
        "+1.2.3.4 1.1.1.1@b.de", "5 " * 5000, "7" * 20000, "x" * 100000, "a." * 20000 + "@", "1-" * 4000 + CARD,
    ]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    found = find_private_data(documents(rows)).select("doc_id", span_list("rule_spans").alias("rules"), span_list("spans").alias("all"))
    got = sorted(map(tuple, found.collect()))
    assert [row[:2] for row in got] == sorted((i, by_rules(text)) for i, text in rows)
    assert all(row[1] == row[2] for row in got)
    assert find_private_data(documents([])).count() == 0


def test_contexts_find_other_identifiers(documents):
    rows = [(i, f"please write to user{i}@mail.example now") for i in range(40)]
    rows += [(100, "please write to jane(at)mail7 now"), (101, "room number 12b is free")]
    found = {row["doc_id"]: row["all"] for row in find_private_data(documents(rows)).select("doc_id", span_list("spans").alias("all")).collect()}
    start = len("please write to ")
    assert found[100] == f"email:{start}:{start + len('jane(at)mail7')}"
    assert found[101] == ""


def test_one_word_labels_find_other_identifiers(documents):
    # Names and numbers are made up; the words before the labels differ in every text.
    rows = [(i, f"Name{chr(97 + i % 26)}{chr(97 + i // 26)} phone: +49 30 12345{i:02}") for i in range(60)]
    rows += [(100, "Anna Schmidt phone: 030-1234"), (101, "order 12 phone: 030-1235"), (102, "phone: 030-1236"), (103, "order 12 of 030-1237")]
    found = {row["doc_id"]: row["all"] for row in find_private_data(documents(rows)).select("doc_id", span_list("spans").alias("all")).collect()}
    assert [found[i] for i in range(100, 104)] == ["phone:20:28", "phone:16:24", "phone:7:15", ""]


def test_contexts_come_from_the_text_before(documents):
    # Made-up numbers: one that a rule finds and one that none does, in the same place.
    rows = [(1, "order 12 phone: +49 30 1234567"), (2, "order 12 phone: 030-1234"), (3, "a1 b2 030-1234"), (4, "a1 b2 x@y.de"), (5, "c (x@y.de")]
    found = identifiers(documents(rows)).where("value in ('+49 30 1234567', '030-1234', 'x@y.de')").collect()
    label, other = ["phone:", "12 phone:"], ["b2", "a1 b2"]
    assert {row["doc_id"]: row["contexts"] for row in found} == {1: label, 2: label, 3: other, 4: other, 5: None}
