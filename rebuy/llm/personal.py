"""Personal data in texts: e-mail and IP addresses, card and phone numbers, also in disguise.

Texts are read twice: as they stand, and after small transducers have undone disguises
(look-alike letters, spelled digits, "at" and "dot" in words or brackets). What they write
keeps track of where it came from, so spans always refer to the text as it was given.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rebuy.llm.secrets import without_spans

# Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Runs of digits are tried from their beginning only: a later start cannot do better.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = "[PERSONAL]"

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip(map(ord, "АВЕКМНОРСТУХІЈЅаеорсухіјѕһԁ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινο"),
                      "ABEKMHOPCTYXIJSaeopcyxijshd" "ABEZHIKMNOPTYXaivo"))
# Digits from 0 to 9 in English, Spanish, French and German.
SPELLED = ("zero one two three four five six seven eight nine",
           "cero uno dos tres cuatro cinco seis siete ocho nueve",
           "zéro un deux trois quatre cinq six sept huit neuf",
           "null eins zwei drei vier fünf sechs sieben acht neun")
DIGITS = {word: str(n) for words in SPELLED for n, word in enumerate(words.split())}
# A spoken "at" counts only before a domain with one of these endings: "looked at the dot in it" is prose.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "de", "fr", "es", "ch", "at")
_DOT = r"(?:\s{0,3}[\[({<]?\s{0,3}(?:\b(?:dot|punto|point|punkt)\b|\.)\s{0,3}[\])}>]?\s{0,3})"
_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
DISGUISES = re.compile(
    r"(?P<none>[\xad\u200b-\u200d\u2060\ufeff]+)"
    r"|(?P<at>[\[({<]\s{0,3}(?:at|@|arroba|arobase)\s{0,3}[\])}>]"
    rf"|\b(?:at|arroba|arobase)\b(?=\s{{1,3}}[A-Z0-9-]{{1,63}}(?:{_DOT}[A-Z0-9-]{{1,63}}){{0,4}}{_DOT}(?:{'|'.join(ENDINGS)})\b))"
    r"|(?P<dot>[\[({<]\s{0,3}(?:dot|punto|point|punkt|\.)\s{0,3}[\])}>]|\b(?:dot|punto|point|punkt)\b)"
    rf"|(?P<plus>\bplus\b(?=[\s-]{{1,3}}(?:[0-9]|(?:{_DIGIT})\b)))"
    rf"|(?P<digit>\b(?:{_DIGIT})\b)", re.IGNORECASE)


BRACKETS = re.compile(r"[\[({<]\s{0,3}(?:at|@|arroba|arobase|dot|punto|point|punkt|\.)\s{0,3}[\])}>]|[\xad\u200b-\u200d\u2060\ufeff]")
AT_WORDS, DOT_WORDS = {"at", "arroba", "arobase"}, {"dot", "punto", "point", "punkt"}


class PlainLetters(dict):
    """Maps a character to the ASCII one that it stands for, else to itself."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else "-" if unicodedata.category(char) == "Pd" \
            else unicodedata.normalize("NFKC", LOOKALIKES.get(code, char))
        self[code] = plain if len(plain) == 1 and plain.isascii() else code
        return self[code]


PLAIN = PlainLetters()


def passes_luhn(digits: str) -> bool:
    """Whether the digits' check sum is that of a card number."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + twice) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Number of kind, start and end of what is written openly, in order."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, m.start(), m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def may_hide(text: str) -> bool:
    """Whether a text has what it takes for a disguise that spans more than one character."""
    text = text.lower()
    if BRACKETS.search(text):
        return True
    words = text.replace(",", " ").replace("-", " ").split()
    told = set(words)
    spoken = not told.isdisjoint(AT_WORDS)
    if (spoken or "@" in text) and not told.isdisjoint(DOT_WORDS) or spoken and any(f".{e}" in text for e in ENDINGS):
        return True
    spelled = [i for i, word in enumerate(words) if word in DIGITS]
    return any(b == a + 1 for a, b in zip(spelled, spelled[1:])) or any(
        words[j][-1:].isdigit() or words[j][:1].isdigit() for i in spelled for j in (i - 1, i + 1) if 0 <= j < len(words))


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and the stretches it is made of: where each begins in it,
    where it begins and ends in `text`, and whether it was rewritten as a whole."""
    text = text if text.isascii() else text.translate(PLAIN)
    if not may_hide(text):
        return text, [(0, 0, len(text), False)]
    parts, stretches, length, done, last = [], [], 0, 0, None
    for m in [*DISGUISES.finditer(text), None]:
        kind, begin = (m.lastgroup, m.start()) if m else (None, len(text))
        gap = text[done:begin]
        if last in ("at", "dot", "plus"):
            done += len(gap) - len(gap := gap.lstrip())
        if kind in ("at", "dot"):
            gap = gap.rstrip()
        elif kind == last == "digit" and not gap.strip(" ,-"):
            gap = ""
        signs = {None: "", "none": "", "at": "@", "dot": ".", "plus": "+"}
        for part, start, end, whole in ((gap, done, done + len(gap), False),
                                        (DIGITS[m[0].lower()] if kind == "digit" else signs[kind], begin,
                                         m.end() if m else begin, True)):
            if part:
                parts.append(part)
                stretches.append((length, start, end, whole))
                length += len(part)
        done, last = m.end() if m else begin, last if kind == "none" else kind
    return "".join(parts), stretches


def hidden_spans(text: str) -> list[tuple[int, int, int]]:
    """Number of kind, start and end of what is found only once disguises are undone."""
    clear, stretches = undisguised(text)
    if clear == text:
        return []
    found, begins = [], [s[0] for s in stretches]
    for kind, start, end in plain_spans(clear):
        made, begin, _, whole = stretches[bisect_right(begins, start) - 1]
        begin += 0 if whole else start - made
        made, last, stop, whole = stretches[bisect_right(begins, end - 1) - 1]
        stop = stop if whole else last + end - made
        if text[begin:stop] != clear[start:end]:
            found.append((kind, begin, stop))
    return found


def find_personal(text: str) -> list[tuple[int, int, int, bool]]:
    """Number of kind, start, end and whether it was hidden, of all personal data, in order."""
    found = plain_spans(text)
    hidden = [(k, s, e, True) for k, s, e in hidden_spans(text)
              if not any(k == kind and s < end and start < e for kind, start, end in found)]
    return sorted([(*f, False) for f in found] + hidden)


def personal_spans(text: Column) -> Column:
    """Array of kind, start, end (code points, end exclusive) and hidden of personal data in whole texts.

    Kinds: `email`, `ip` (four numbers up to 255), `card` (13 to 19 digits with a right check
    sum) and `phone` (9 to 15 digits after a plus). Disguised data is found by the same
    forms, unless it overlaps open data of its kind. Null and empty texts have none.
    """

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint,hidden:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("hidden", pa.bool_())]))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "hidden": h}
                          for k, s, e, h in find_personal(t.as_py() or "")] for t in texts], kind)

    return spans(text)


def mask_personal(text: Column, mark: str = MARK) -> Column:
    """The text with a mark in place of personal data; other texts stay as they are."""
    return without_spans(text, personal_spans(text), mark)


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of what is written openly."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    opened = F.filter("found", lambda s: ~s["hidden"])
    count = lambda kind: F.size(F.filter(opened, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                         s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(opened), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
