"""Personal data in text, also behind look-alike letters, spelled digits and at/dot disguises.

Identifiers are first found as written. Then a chain of small transducers rewrites
disguised stretches to plain ASCII and records where each stretch came from; the same
detectors run on the rewritten text, and what they add is mapped back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic, Greek and Armenian letters, each followed by the ASCII letter it looks like.
_LOOKALIKES = str.maketrans(dict((
    "АA", "ВB", "ЕE", "ЅS", "ІI", "ЈJ", "КK", "МM", "НH", "ОO", "РP", "СC", "ТT", "УY", "ХX",
    "аa", "еe", "іi", "јj", "кk", "оo", "рp", "сc", "уy", "хx", "ѕs", "ԁd", "ԛq", "ԝw", "һh",
    "ΑA", "ΒB", "ΕE", "ΖZ", "ΗH", "ΙI", "ΚK", "ΜM", "ΝN", "ΟO", "ΡP", "ΤT", "ΥY", "ΧX",
    "αa", "ιi", "κk", "νv", "οo", "ρp", "υu", "χx", "օo", "սu"))) | {
    # Full-width forms of all printable ASCII characters.
    0xFEE0 + c: c for c in range(0x21, 0x7F)} | {0x3000: 0x20}

# Digits as words in English, German, Spanish and French, from zero to nine.
_DIGIT_WORDS = {word: str(digit) for digit, words in enumerate((
    ("zero", "oh", "null", "cero", "zéro"), ("one", "eins", "uno", "un"), ("two", "zwei", "dos", "deux"),
    ("three", "drei", "tres", "trois"), ("four", "vier", "cuatro", "quatre"), ("five", "fünf", "cinco", "cinq"),
    ("six", "sechs", "seis"), ("seven", "sieben", "siete", "sept"), ("eight", "acht", "ocho", "huit"),
    ("nine", "neun", "nueve", "neuf"))) for word in words}

_WORD = rf"\b(?:{'|'.join(_DIGIT_WORDS)})\b"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_DOT = rf"(?: ?{_OPEN} ?(?:dot|punkt|punto|point|\.) ?{_CLOSE} ?| (?:dot|punkt|punto|point) )"
_DISGUISES = re.compile(
    rf"(?P<digits>(?:\bplus |\+ ?)?(?:{_WORD}|[0-9]++)(?:(?:[ -]|{_DOT}|\.)(?:{_WORD}|[0-9]++))+)"
    rf"|(?P<at> ?{_OPEN} ?(?:at|@) ?{_CLOSE} ?| at (?=[a-z0-9-]++{_DOT}))"
    rf"|(?P<dot>{_DOT})", re.IGNORECASE)
_DIGIT_PART = re.compile(rf"(?P<word>{_WORD})|(?P<plus>plus |\+ ?)|(?P<dot>{_DOT}|\.)|(?P<number>[0-9]+)|[ -]", re.IGNORECASE)
# Without one of these, no disguise but look-alike letters can be present.
_HINT = re.compile(rf"{_OPEN} ?(?:at|@|dot|punkt|punto|point|\.) ?{_CLOSE}| (?:dot|punkt|punto|point) "
                   rf"|{_WORD}[ .-](?:{_WORD}|[0-9])|[0-9][ .-]{_WORD}", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Identifiers as written, by kind and then by place; those of one kind never overlap."""
    found, last = [], 0
    if "@" in text:
        for domain in _DOMAIN.finditer(text):
            begin = domain.start()
            while begin > last and _LOCAL.match(text, begin - 1, begin):
                begin -= 1
            if begin < domain.start():
                found.append(Span("email", begin, last := domain.end()))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(Span("phone", *m.span()))
    return found


class Rewritten(NamedTuple):
    """Plain text with the stretches that were rewritten, in both texts' offsets."""

    text: str
    plain: list[tuple[int, int]]
    source: list[tuple[int, int]]

    def to_source(self, start: int, end: int) -> tuple[int, int] | None:
        """The source span behind a span of the plain text; None if nothing in it was rewritten."""
        low, high = (bisect_right(self.plain, (at, 1 << 62)) - 1 for at in (start, end - 1))
        if low == high and (low < 0 or self.plain[low][1] <= start):
            return None

        def place(at: int, i: int, side: int) -> int:
            if i < 0:
                return at
            if at - side < self.plain[i][1]:
                return self.source[i][side]
            return at - self.plain[i][1] + self.source[i][1]

        return place(start, low, 0), place(end, high, 1)


def _plain_form(match: re.Match) -> str:
    if match["at"]:
        return "@"
    if match["dot"]:
        return "."
    parts = list(_DIGIT_PART.finditer(match[0]))
    # Between spelled digits, spaces only separate words; between numerals they stay.
    gap = "" if any(p["word"] for p in parts) else None
    return "".join(_DIGIT_WORDS[p["word"].lower()] if p["word"] else "." if p["dot"] else p["number"] if p["number"]
                   else p[0] if gap is None else "+" if p["plus"] else gap for p in parts)


def rewrite(text: str) -> Rewritten:
    """Undo disguises: look-alike letters one by one, then at/dot disguises and spelled digits."""
    plain, source, pieces = [], [], []
    letters = text if text.isascii() else text.translate(_LOOKALIKES)
    done = length = 0
    changed = [m for m in _DISGUISES.finditer(letters)] if _HINT.search(letters) else []
    for m in changed:
        form = _plain_form(m)
        pieces += [letters[done:m.start()], form]
        length += m.start() - done
        if form != m[0]:
            plain.append((length, length + len(form)))
            source.append(m.span())
        length += len(form)
        done = m.end()
    return Rewritten("".join([*pieces, letters[done:]]), plain, source)


def disguised_identifiers(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows whole; none lies inside a known one of its kind."""
    rewritten = rewrite(text)
    if rewritten.text == text:
        return []
    added = []
    for kind, start, end in identifiers(rewritten.text):
        span = rewritten.to_source(start, end)
        if span is None:  # not rewritten by length: only look-alike letters can differ
            shift = bisect_right(rewritten.plain, (start, 1 << 62)) - 1
            move = rewritten.source[shift][1] - rewritten.plain[shift][1] if shift >= 0 else 0
            span = start + move, end + move
        if not any(k.kind == kind and k.start <= span[0] and span[1] <= k.end for k in known):
            added.append(Span(kind, *span))
    return added


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _all_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    written = identifiers(text or "")
    spans = written + disguised_identifiers(text or "", written)
    return written, sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of e-mail addresses, IP addresses, payment cards and phone numbers in ``docs`` (doc_id, text).

    Returns per row two arrays of (kind, start, end), in code points with the end
    excluded: written, the identifiers as they stand, and spans, which adds the
    disguised ones. Null and empty texts have none; other columns are ignored.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_all_spans(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([f[i] for f in found], _SPANS) for i in (0, 1))],
                ["doc_id", "written", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(find, f"doc_id long, written {spans}, spans {spans}")


def mask_text(text: str) -> str:
    """``text`` with each identifier, disguised or not, replaced by its kind in angle brackets."""
    out, done = [], 0
    for kind, start, end in sorted(_all_spans(text)[1], key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and rows, identifiers in ``text`` masked; null stays null."""

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if t.as_py() is None else mask_text(t.as_py()) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(mask, docs.schema)


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: identifiers by kind, a checksum of those as written, and all spans as text."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("written").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
