"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Addresses, network addresses, card numbers and international phone numbers stand for themselves:
once confirmed, their score is high enough in any context.  Bank accounts must pass their mod-97 check.
Numbers that could be anything (local phone numbers, social security numbers) count only if a word
near them says what they are.

Every pattern passes over a text once, also over long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import pick

#: Lowest score of a span that is returned.
THRESHOLD = 0.5
#: What a fitting word near a span adds to its score, and what a misleading one takes away.
CONTEXT = 0.3
#: Characters before and after a span in which such words count.
NEAR = 40
#: Length of a bank account number by country (ISO 13616).
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "MT": 31,
    "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "TR": 26}

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits, with three more after dots where there are.
_DOTTED = re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z][A-Z][0-9][0-9](?: ?[A-Z0-9]){11,27}")
_SSN = re.compile(r"[0-9][0-9]*+(?:-[0-9]++)*+")
_LOCAL_PHONE = re.compile(r"[0-9][0-9]*+(?:\)?[ ./-][0-9]++)*+")
_MISLEADING = re.compile(r"\b(?:version|isbn|order|invoice|serial|page|example)\b")

Span = tuple[int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """The check of card numbers: from the right, every second digit counts twice, as the sum of its digits."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (twice + sum(map(int, number[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check of bank accounts: letters count from 10, the first four characters go to the end."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses that do not overlap, found from their ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        first = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield first, free
        at = text.find("@", free)


def _spans(pattern: re.Pattern) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


def _accounts(text: str) -> Iterator[Span]:
    """Spans that start like a bank account, as long as its country says."""
    for m in _IBAN.finditer(text):
        wanted, end = IBAN_LENGTHS.get(m.group()[:2], 0), m.start()
        while wanted and end < m.end():
            wanted -= text[end] != " "
            end += 1
        alone = not text[max(0, m.start() - 1):m.start()].isalnum() and not text[end:end + 1].isalnum()
        if not wanted and end > m.start() and alone:
            yield m.start(), end


def _is_ip(span: str) -> bool:
    parts = [p.lstrip("0") for p in span.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


class Rule(NamedTuple):
    """How one kind of personal data is found: ``score`` holds for confirmed spans without any context."""

    kind: str
    propose: Callable[[str], Iterator[Span]]
    confirm: Callable[[str], bool]
    score: float
    words: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(words) + r")\b")


_CALL = _words("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "anruf", "teléfono",
               "móvil", "llamar", "téléphone", "portable", "appeler")
RULES = [
    Rule("email", _emails, lambda s: True, 0.9, _words("e-?mail", "mail", "contact", "correo", "courriel", "kontakt")),
    Rule("ip", _spans(_DOTTED), _is_ip, 0.8, _words("ip", "host", "server", "login", "address", "adresse")),
    Rule("card", _spans(_GROUPED), lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), 0.8,
         _words("card", "visa", "mastercard", "credit", "karte", "kreditkarte", "tarjeta", "carte")),
    Rule("phone", _spans(_PHONE), lambda s: 8 <= len(digits(s)) <= 15, 0.8, _CALL),
    Rule("iban", _accounts, lambda s: mod97(s.replace(" ", "")), 0.8, _words("iban", "account", "konto", "cuenta", "compte")),
    Rule("ssn", _spans(_SSN), lambda s: re.fullmatch("[0-9]{3}-[0-9]{2}-[0-9]{4}", s) is not None, 0.3,
         _words("ssn", "social security")),
    Rule("local_phone", _spans(_LOCAL_PHONE), lambda s: 7 <= len(digits(s)) <= 12, 0.3, _CALL),
]
#: Kinds that count in any context.
CERTAIN = ["email", "ip", "card", "phone"]


def find(text: str, threshold: float = THRESHOLD) -> list[tuple[str, int, int, float]]:
    """Personal data in a text: kind, first character, last + 1, and score; by kind in the order of ``RULES``, then place.

    Spans of one kind do not overlap.  Kinds outside ``CERTAIN`` leave out what another kind has taken.
    """
    found: list[tuple[str, int, int, float]] = []
    for kind, propose, confirm, score, words in RULES:
        taken = [] if kind in CERTAIN else sorted((a, b) for _, a, b, _ in found)
        next_taken = 0
        for first, last in propose(text):
            if last - first > 200 and kind not in CERTAIN or not confirm(text[first:last]):
                continue
            near = (text[max(0, first - NEAR):first] + " " + text[last:last + NEAR]).lower()
            value = score + CONTEXT * ((words.search(near) is not None) - (_MISLEADING.search(near) is not None))
            while next_taken < len(taken) and taken[next_taken][1] <= first:
                next_taken += 1
            free = next_taken == len(taken) or taken[next_taken][0] >= last
            if value >= threshold and free:
                found.append((kind, first, last, round(min(value, 1.0), 2)))
    return found


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = THRESHOLD) -> DataFrame:
    """The personal data in every whole text: ``id`` and ``spans`` (``kind``, ``first``, ``last``, ``score``).

    Places count characters (code points), ``last`` is exclusive.  Each input row gives one row, in
    any case: rows may repeat, ids may be missing, a null or empty text has no spans, and other
    columns are left behind.  An empty table gives an empty result.
    """
    rows = pick(documents, id=id_col, text=text_col)
    span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "first", "last", "score"), s)) for s in find(t.as_py() or "", threshold)]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(span))], ["id", "spans"])

    return rows.mapInArrow(search, f"id {dict(rows.dtypes)['id']}, "
                           "spans array<struct<kind: string, first: long, last: long, score: double>>")


def number_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spelled(spans: Column, kinds: list[str] | None = None) -> Column:
    """A column of ``kind:first:last`` for the spans (of some kinds), joined by commas."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
