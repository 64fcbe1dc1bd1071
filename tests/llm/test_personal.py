"""Personal data, open and disguised. All addresses and numbers here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from rebuy.llm.personal import KINDS, MARK, find_personal, mask_personal, passes_luhn, personal_spans, plain_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
HIDDEN = [
    ("write to john (at) example [dot] com now", "john (at) example [dot] com"),
    ("é jane.roe at mail dot example dot org.", "jane.roe at mail dot example dot org"),
    ("јоhn@ехаmple.com!", "јоhn@ехаmple.com"),
    ("x jo​hn@exam​ple.com", "jo​hn@exam​ple.com"),
    ("host one nine two dot one six eight dot zero dot one", "one nine two dot one six eight dot zero dot one"),
    ("call plus four four two zero seven nine four six zero one two three", "plus four four two zero seven nine four six zero one two three"),
    ("card ４１１１ 1111 1111 1111", "４１１１ 1111 1111 1111"),
    ("card four one one one 1111 1111 one one one one.", "four one one one 1111 1111 one one one one"),
]


def by_pattern(text):
    """The open forms by their plain patterns."""
    found = []
    for k, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (k == 0 or k == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or k == 2 and 13 <= len(digits) <= 19 and passes_luhn(digits)
                    or k == 3 and 9 <= len(digits) <= 15):
                found.append((k, *m.span()))
    return found


def test_open_forms_match_their_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@", ".", ".", "1", "25", "256", "007", " ", "-", "+", "(", "_", "%", "4111 1111 1111 1111",
              "é", "+49 30 123456", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(25)))
        assert plain_spans(text) == by_pattern(text), text


def test_disguises():
    for text, hidden in HIDDEN:
        assert [text[s:e] for _, s, e, h in find_personal(text) if h] == [hidden], text
    for clean in ["One of the six looked at the dot in the picture.", "plus one, at home. Dot com", "deux ou trois, à six",
                  "Мама мыла раму at noon", "sum: one two three four five six seven"]:
        assert find_personal(clean) == []


def test_open_data_is_not_found_twice():
    text = "mail jo@example.com dot one and 4111-1111-1111-1111"
    assert [(KINDS[k], text[s:e]) for k, s, e, _ in find_personal(text)] == [
        ("email", "jo@example.com"), ("card", "4111-1111-1111-1111")]


def test_odd_texts(spark):
    long = "a" * 300_000 + " " * 300_000 + "1" * 300_000 + "[" * 100_000 + "1." * 1000 + " me@example.com"
    docs = spark.createDataFrame([(1, None, 2), (2, "", 2), (3, long, 2), (4, "to me@example.com", 2), (4, "to me@example.com", 2)],
                                 "id long, text string, spans long")
    found = docs.select("id", "spans", personal_spans(F.col("text")).alias("s"), mask_personal(F.col("text")).alias("m")).orderBy("id").collect()
    assert [len(r.s) for r in found][:2] == [0, 0]
    assert "email" in [x.kind for x in found[2].s] and found[2].m.endswith(MARK)
    assert [r.m for r in found[3:]] == [f"to {MARK}"] * 2 and found[0].m is None and found[1].m == ""
    assert docs.limit(0).select(personal_spans(F.col("text"))).count() == 0
