"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Each kind has a pattern, a check of what it matched and a starting score.  Numbers
that carry check digits must pass them: Luhn for payment cards, mod 97 for bank
accounts.  Kinds that a pattern alone can't settle start below the threshold and
need a word nearby that names them, such as "phone" before a number without a
country code; a word that speaks against a kind lowers its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
NEAR = 40  # characters before and after a span in which words count

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile("[^0-9]+")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: ``find`` gives spans, ``confirm`` checks what they hold."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool] = lambda found: True
    score: float = 1.0
    words: re.Pattern | None = None  # its group ``for`` raises the score, ``against`` lowers it


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two digits after the country fit an international bank account number."""
    plain = account.replace(" ", "").upper()
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    search = re.compile(pattern).finditer
    return lambda text: (m.span() for m in search(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: looking for names first would read long words over and over."""
    done = 0
    for found in AT_DOMAIN.finditer(text):
        start = found.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            done = found.end()
            yield start, done


def near(speaks_for: str, speaks_against: str = "(?!)") -> re.Pattern:
    return re.compile(rf"(?<![^\W\d_])(?:(?P<for>{speaks_for})|(?P<against>{speaks_against}))(?![^\W\d_])", re.IGNORECASE)


def context(text: str, start: int, end: int, words: re.Pattern) -> float:
    """What the closest word before a span, or else after it, adds to its score."""
    before = list(words.finditer(text[max(0, start - NEAR):start]))
    word = before[-1] if before else words.search(text[end:end + NEAR])
    return 0.0 if word is None else 0.4 if word["for"] else -0.3


def size(found: str) -> int:
    return len(DIGIT.sub("", found))


#: In the order in which spans of one start are listed.
KINDS = (
    Kind("email", emails),
    Kind("ip", spans(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda found: all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in found.split("."))),
    Kind("card", spans(r"[0-9](?:[ -]?[0-9])++"), lambda found: 12 <= size(found) <= 19 and luhn(DIGIT.sub("", found))),
    Kind("phone", spans(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= size(found) <= 15),
    Kind("iban", spans(r"(?<![^\W_])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![^\W_])"), mod97, 0.8, near("iban|konto|account|compte|cuenta|bank")),
    Kind("local_phone", spans(r"(?<![\w+.,-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,5}){1,4}(?![\w]|[.,-][0-9])"),
         lambda found: 7 <= size(found) <= 12, 0.2,
         near("phone|mobile|cell|call|tel|fax|telefon|handy|mobil|téléphone|portable|teléfono|móvil",
              "order|invoice|isbn|version|rechnung|facture|factura")),
    Kind("national_id", spans(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
         lambda found: found[:3] not in ("000", "666") and found[0] != "9" and found[4:6] != "00" and found[7:] != "0000", 0.4,
         near("ssn|social security", "part|serial|model|order")),
)


def found_in(text: str, kinds: tuple[Kind, ...] = KINDS) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, score`` of the spans at or above the threshold, by start, then kind.

    Kinds that need a word nearby give way to spans of surer kinds that they overlap.
    """
    sure, others = [], []
    for order, kind in enumerate(kinds):
        for start, end in kind.find(text):
            if not kind.confirm(text[start:end]):
                continue
            score = kind.score + (context(text, start, end, kind.words) if kind.words else 0)
            if score >= THRESHOLD:
                (sure if kind.score >= THRESHOLD else others).append((start, order, end, min(score, 1.0)))
    if others:
        taken = sorted((s, e) for s, _, e, _ in sure)
        sure += _free(sorted(others), taken)
    return [(kinds[order].name, start, end, score) for start, order, end, score in sorted(sure)]


def _free(others: list[tuple], taken: list[tuple[int, int]]) -> Iterator[tuple]:
    """Those of ``others`` that overlap none of ``taken``; both are sorted by start."""
    at, reached = 0, 0
    for span in others:
        while at < len(taken) and taken[at][0] < span[2]:
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= span[0]:
            yield span


FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` for every row of ``docs``: an array of ``kind, start, end, score``.

    Positions count characters (code points), the end excluded.  A null or empty
    text has no spans.  A text is read whole, in time that grows with its length;
    repeated rows are read each; a null ``doc_id`` stays null; other columns are ignored.
    """

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            # one text at a time: a batch may hold very long ones
            rows = [[dict(zip(("kind", "start", "end", "score"), f)) for f in found_in(text.as_py() or "")] for text in part.column(1)]
            yield pa.record_batch([part.column(0), pa.array(rows, FOUND)], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>")
