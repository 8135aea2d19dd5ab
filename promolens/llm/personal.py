"""Find personal data in texts.

Patterns propose spans, checksums and number ranges confirm them, and words
nearby raise or lower the score. Addresses, card numbers and international
phone numbers are always reported; shapes that are as often something else
(bank accounts, national phone and identity numbers) only with a score of
``LEAST`` or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in reporting order; the first four are always reported.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "identity")
ALWAYS, LEAST = KINDS[:4], 0.6
#: Characters before a span whose words count as nearby.
NEARBY = 48

#: Score of a confirmed span without context, and the words that raise and lower it.
CONTEXT = {
    "email": (0.9, "mail e-mail email contact reach write", "example"),
    "ip": (0.7, "ip address addr host client server login", "version release section chapter"),
    "card": (0.8, "card visa mastercard amex credit debit payment", "order invoice tracking isbn serial"),
    "phone": (0.8, "phone tel telephone call mobile cell fax whatsapp", "order invoice part"),
    "iban": (0.9, "iban bank account transfer konto compte cuenta", "serial"),
    "local_phone": (0.4, "phone tel telephone call mobile cell fax whatsapp telefon teléfono téléphone", "order invoice part serial"),
    "identity": (0.4, "ssn social security taxpayer", "order invoice part serial"),
}
_CONTEXT = {k: (score, frozenset(up.split()), frozenset(down.split())) for k, (score, up, down) in CONTEXT.items()}
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only start where a run of digits does, so no run is tried from its middle.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NO_DIGITS = str.maketrans("", "", " ().+-")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[d] for d in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        before = text[done:m.start()]
        start = m.start() - (len(before) - len(before.rstrip(_LOCAL)))
        done = m.start() + 1  # no local part reaches over an earlier @
        if start < m.start():
            done = m.end()
            yield start, m.end()


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose shape, checksum and ranges fit, by kind."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if "." in text:
        for m in _IP.finditer(text):
            if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
                yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := m[0].translate(_NO_DIGITS)) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(m[0].translate(_NO_DIGITS)) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod_97(m[0].replace(" ", "")):
            yield "iban", *m.span()
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("identity", _IDENTITY)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _score(text: str, kind: str, start: int) -> float:
    score, up, down = _CONTEXT[kind]
    words = {w.lower() for w in _WORD.findall(text, max(0, start - NEARBY), start)}
    return score + (1 - score) / 2 * bool(words & up) - score / 2 * bool(words & down)


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``kind``, ``start``, ``end`` (characters) and score of all personal data in a text, by kind and start.

    Spans of different kinds may overlap, but those of the last three kinds keep clear of all others.
    """
    if not text or not re.search("[0-9@]", text):
        return []
    found: list[tuple[str, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for kind, start, end in _proposed(text):
        score = _score(text, kind, start)
        if kind in ALWAYS:
            taken.append((start, end))
            found.append((kind, start, end, score))
        elif score >= LEAST:
            found.append((kind, start, end, score))
    if len(taken) < len(found):
        free, last = [], 0
        busy = iter(sorted(taken))
        held = next(busy, None)
        for span in sorted((s for s in found if s[0] not in ALWAYS), key=lambda s: (s[1], KINDS.index(s[0]))):
            while held and held[1] <= span[1]:
                held = next(busy, None)
            if span[1] >= last and not (held and held[0] < span[2]):
                free.append(span)
                last = span[2]
        found = [s for s in found if s[0] in ALWAYS] + free
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (``kind``, ``start``, ``end``, ``score``) of every row.

    Whole texts are searched, in time proportional to their length. Null and
    empty texts have no spans. Rows are independent: repeated rows and ids stay
    as they are, a null id too, and other columns are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(task, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int,score:double>>")
