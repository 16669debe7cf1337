"""Personal data in whole texts, found by expanding anchors.

One Aho-Corasick pass finds at-signs, plus signs, digits, URL schemes and words that
announce an identifier. A small parser for each kind expands its anchor to the left
and right and validates what it finds, so texts without anchors cost one pass and no
pattern is tried at every position.

Spans count code points, end exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revisa.llm.corpus import python_workers, read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: The kinds whose spans follow fixed patterns; the other kinds only add to them.
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn", "customer id", "tax id")

DIGITS = frozenset("0123456789")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s\"'<>]+")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?))?[ :#=]{1,3}([A-Z]{0,4}[0-9][A-Za-z0-9-]{4,32}[A-Za-z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9])+")
#: Length of an account number (IBAN) without spaces, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 33: "RU",
    }.items()
    for country in countries.split()
}
_CAPITALS = {capital: capital + 32 for capital in range(65, 91)}
_NOT_DIGIT = re.compile(r"[^0-9]")

SCHEMA = (
    "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string, n_url bigint, n_account bigint"
)


def _anchors() -> ahocorasick.Automaton:
    """Finds anchors in text whose capitals are lowered."""
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("url", len(scheme)))
    for cue in ACCOUNT_CUES:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of ``digits`` is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _lowered(text: str) -> str:
    """``text`` with small letters, each at its old place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else text.translate(_CAPITALS)


def _iban_end(text: str, at: int) -> int:
    """Where the IBAN that starts at ``at`` ends, written in groups or not; 0 if none does."""
    length = IBAN_LENGTHS.get(text[at : at + 2])
    if not length or text[at - 1 : at].isalnum() or not (found := _IBAN.match(text, at, at + 2 * length)):
        return 0
    end = at
    for _ in range(length):
        end += text[end : end + 1] == " "
        end += 1
    number = text[at:end].replace(" ", "")
    if end > found.end() or text[end : end + 1].isalnum():
        return 0
    return end if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1 else 0


def _is_octet(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _local_part_start(text: str, at: int, lowest: int) -> int:
    """Where the run of local-part characters that ends at ``at`` begins."""
    start = at
    while start > lowest:
        piece = text[max(lowest, start - 64) : start]
        rest = len(piece.rstrip(_LOCAL_PART))
        start -= len(piece) - rest
        if rest:
            break
    return start


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind's place in :data:`KINDS`, end) of every span, sorted."""
    spans: list[tuple[int, int, int]] = []
    email_end = digits_end = ip_end = url_end = 0
    for last, (anchor, length) in automaton.iter(_lowered(text)):
        at = last - length + 1
        if anchor == "digit":
            if at > 1 and text[at - 2 : at] in IBAN_LENGTHS and (end := _iban_end(text, at - 2)):
                spans.append((at - 2, 5, end))
            # The first digit of a run: later digits of a match lie before its end.
            if at >= digits_end and (found := _CARD.match(text, at)):
                digits_end = found.end()
                number = _NOT_DIGIT.sub("", found[0])
                if 12 <= len(number) <= 19 and luhn(number):
                    spans.append((at, 2, digits_end))
            if at >= ip_end:
                if found := _IP.match(text, at):
                    ip_end = found.end()
                    if all(_is_octet(part) for part in found[0].split(".")):
                        spans.append((at, 1, ip_end))
                else:
                    # No address starts within this run of digits either.
                    ip_end = at + 1
                    while text[ip_end : ip_end + 1] in DIGITS:
                        ip_end += 1
        elif anchor == "email":
            start = _local_part_start(text, at, email_end)
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                email_end = found.end()
                spans.append((start, 0, email_end))
        elif anchor == "phone":
            if (found := _PHONE.match(text, at)) and 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append((at, 3, found.end()))
        elif anchor == "url":
            if at >= url_end and (found := _URL.match(text, last + 1)):
                url_end = last + 1 + len(found[0].rstrip(".,;:!?)]}"))
                if url_end > last + 1:
                    spans.append((at, 4, url_end))
        elif (found := _ACCOUNT.match(text, last + 1)) and not _iban_end(text, found.start(1)):
            spans.append((found.start(1), 5, found.end(1)))
    return sorted(set(spans))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _anchors()
    for batch in batches:
        found = [find_spans(text or "", automaton) for text in batch.column("text").to_pylist()]
        counts = [[sum(kind == k for _, kind, _ in spans) for spans in found] for k in range(len(KINDS))]
        base = [_listed([s for s in spans if s[1] < len(BASE_KINDS)]) for spans in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                *(pa.array(c, pa.int64()) for c in counts[:4]),
                pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                pa.array([_listed(spans) for spans in found], pa.string()),
                *(pa.array(c, pa.int64()) for c in counts[4:]),
            ],
            names=[field.split()[0] for field in SCHEMA.split(", ")],
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its personal data.

    Counts of each kind, all spans as ``kind:start:end`` and a digest of the spans of
    the fixed kinds. Repeated rows give repeated results; other columns are ignored.
    """
    python_workers(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return find_personal_data(read_table(spark, folder, "documents"))
