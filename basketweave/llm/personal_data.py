"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Plain identifiers are found in the text as it stands.  Then transducers undo
common disguises one after the other: look-alike letters, spelled digits, "at"
and "dot".  Each keeps, for every character it writes, the span of its input
that the character came from; identifiers in the normalised text are mapped
back through all of them.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.llm.domain_endings import DOMAIN_ENDINGS
from basketweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match that starts within a run of digits could start before it, so only the run's start is tried
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters and digits of other scripts that look like ASCII ones, in pairs.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁһѡΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαıſİ\u212a",
    "ABEKMHOPCTXaeopcyxijsdhwABEZHIKMNOPTYXoaisIK",
    strict=True,
))
#: Full-width forms stand 0xFEE0 above their ASCII characters.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))

_LIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
_PLAIN_LETTERS = str.maketrans(LOOKALIKES)
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
#: A spelled digit, with the gap to the next one; words of a plain address stay.
SPELLED = re.compile(
    rf"(?<![\w@])(?:(?P<char>plus)[ ]+(?=[0-9]|{_DIGIT}\b)"
    rf"|(?P<digit>{_DIGIT})\b(?![\w.%+-]{{0,64}}@)(?:[ -]+(?={_DIGIT}\b(?![\w.%+-]{{0,64}}@)))?)",
    re.IGNORECASE,
)
_DOT = r"(?:[ ]*+[(\[{<][ ]*dot[ ]*[)\]}>][ ]*|[ ]+dot[ ]+)"
_ENDING = "(?:xn--[a-z0-9-]+|" + "|".join(sorted(DOMAIN_ENDINGS)) + ")"
#: "Look at the dot in the middle" names no address, though .in is a domain.
_SENTENCE = r"(?:the|an?|this|that|each|every)[ ]+dot[ ]+(?:am|as|at|be|by|do|here|in|is|it|like|me|my|no|now|so|to|us|you)\b"
#: A bare "at" stands for @ only before a name spelled with "dot" that ends in a top-level domain.
SIGNS = re.compile(
    rf"(?P<at>(?<! )[ ]*+[(\[{{<][ ]*at[ ]*[)\]}}>][ ]*"
    rf"|(?<=[a-z0-9_%+-])[ ]+at[ ]+(?!{_SENTENCE})(?=(?:[a-z0-9.-]+{_DOT})+{_ENDING}\b(?![ ]+dot\b)))"
    rf"|(?<=[a-z0-9]){_DOT}(?=[a-z0-9])",
    re.IGNORECASE,
)
#: No ASCII text without one of these holds a disguise; bytes are searched in lower case.
_HINTS = re.compile(rb"dot|at[ ]*[)\]}>]|" + rf"{_DIGIT}[ ().-]+(?:[0-9]|{_DIGIT})|[0-9][ ().-]+{_DIGIT}|plus[ ]+[0-9]".encode())


def luhn(digits: str) -> bool:
    """Whether the last digit of ``digits`` is their check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Characters of NAME, ``@`` and DOMAIN, leftmost first; looked for only around each ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in NAME:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        at = text.find("@", max(free, at + 1))


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the identifiers in ``text``, by start and then kind as in KINDS."""
    found = [(start, end, "email") for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if 12 <= len(m[0]) <= 40 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Rewritten:
    """``text`` with one character in place of each match of ``pattern``, and where each character came from."""

    def __init__(self, text: str, pattern: re.Pattern[str], char: Callable[[re.Match[str]], tuple[str, int]]):
        """``char`` gives a match's character and the end of the part that it stands for."""
        out, self.places, self.sources, done, size = [], [], [], 0, 0
        for m in pattern.finditer(text):
            written, end = char(m)
            out += [text[done : m.start()], written]
            size += m.start() - done
            self.places.append(size)
            self.sources.append((m.start(), end, m.end()))
            size, done = size + 1, m.end()
        self.text = "".join([*out, text[done:]]) if out else text

    def source(self, at: int) -> tuple[int, int]:
        """Start and end in the original of the character at ``at``."""
        k = bisect_right(self.places, at) - 1
        if k < 0:
            return at, at + 1
        start, end, after = self.sources[k]
        past = at - self.places[k]
        return (after + past - 1, after + past) if past else (start, end)


def _digit(m: re.Match[str]) -> tuple[str, int]:
    return (DIGIT_WORDS[m["digit"].lower()], m.end("digit")) if m["digit"] else ("+", m.end("char"))


def _sign(m: re.Match[str]) -> tuple[str, int]:
    return "@" if m["at"] else ".", m.end()


def undisguised(text: str) -> Iterator[tuple[str, list[Rewritten]]]:
    """``text`` without disguises, and the rewritings that led there, for each way to read it.

    Spelled digits may be words too, as in the domain ``.one``, so there is a
    reading with and one without them.
    """
    letters = text.translate(_PLAIN_LETTERS) if not text.isascii() else text
    digits = Rewritten(letters, SPELLED, _digit)
    for steps in ([], [digits]) if digits.places else ([],):
        signs = Rewritten(steps[-1].text if steps else letters, SIGNS, _sign)
        if signs.text != text:
            yield signs.text, [*steps, signs]


def _covered(span: tuple[int, int, str], known: list[tuple[int, int]]) -> bool:
    """Whether one of ``known``, sorted and apart from each other, holds all of ``span``."""
    at = bisect_right(known, span[0], key=lambda k: k[0]) - 1
    return at >= 0 and span[1] <= known[at][1]


def _one_word_more(text: str, start: int, end: int, known: list[tuple[int, int]]) -> bool:
    """Whether the span is one of ``known`` and a single word of letters before or after it."""
    at = bisect_right(known, end, key=lambda k: k[1]) - 1
    if at < 0 or known[at][0] < start:
        return False
    more = re.findall(r"\w+", text[start : known[at][0]] + " " + text[known[at][1] : end])
    return len(more) == 1 and more[0].isalpha()


def disguised_identifiers(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers of ``text`` that only show without disguises.

    One may hold a part that ``plain`` lists already; it is left out only if a
    plain one of its kind covers it whole, or if it adds no more than one
    spelled digit to a complete number ("call +1 988 555 2485. One of us ...").
    """
    known = {kind: [s[:2] for s in plain if s[2] == kind] for kind in KINDS}
    found = set()
    for clear, steps in undisguised(text):
        for a, b, kind in identifiers(clear):
            for step in reversed(steps):
                a, b = step.source(a)[0], step.source(b - 1)[1]
            if not _covered((a, b, kind), known[kind]) and not (kind in ("card", "phone") and _one_word_more(text, a, b, known[kind])):
                found.add((a, b, kind))
    return sorted(found)


def personal_spans(raw: bytes) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Plain and disguised identifiers of a UTF-8 text, in characters."""
    text = raw.decode()
    plain = identifiers(text)
    if _HINTS.search(raw.lower()) or not text.isascii() and _LIKE.search(text):
        return plain, disguised_identifiers(text, plain)
    return plain, []


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, counts of plain identifiers, and their spans.

    ``plain`` and ``spans`` list identifiers as ``kind:start:end`` in
    characters, joined by commas; ``spans`` holds the disguised ones too.
    Null and empty texts have none.  Repeated rows are treated alike.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = [personal_spans(t) for t in texts]
            counts = [pa.array([sum(s[2] == kind for s in plain) for plain, _ in rows], pa.int64()) for kind in KINDS]
            spans = [pa.array([_joined(plain) for plain, _ in rows], pa.string()), pa.array([_joined(plain + more) for plain, more in rows], pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *counts, *spans], ["doc_id", *(f"n_{k}" for k in KINDS), "plain", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, plain string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, as ``[email]``.

    All columns stay; a null text stays null.
    """
    schema = docs.schema
    at = docs.columns.index("text")

    def masked(raw: bytes | None) -> str | None:
        if raw is None:
            return None
        text, out, done = raw.decode(), [], 0
        for a, b, kind in sorted(sum(personal_spans(raw), [])):
            if a >= done:
                out += [text[done:a], f"[{kind}]"]
            done = max(done, b)
        return "".join([*out, text[done:]]) if out else text

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            texts = pa.array([masked(t.as_py()) for t in column.cast(pa.large_binary())], column.type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], schema=batch.schema)

    return docs.mapInArrow(rewritten, schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every row of ``documents``, with a digest of the plain spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")
