"""Ticket batches: JSON envelopes whose ``speeding_tickets`` array is decoded element by element.

Values become text as written: strings with their escapes decoded, numbers digit by digit, true and false
as such, nested values as JSON; null and missing keys are null. An element that is no object gives a row of
nulls. A body that is not exactly one well-formed document is corrupt.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.sources import bodies
from citelake.sources.tables import TICKET_COLUMNS

ARRAY_KEY = "speeding_tickets"
DAMAGE = (ValueError, RecursionError)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Number(str):
    """A JSON number as it was written."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _as_json(value) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _as_json(value)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()  # half a surrogate pair is no character


class _Scanner:
    """A place in a JSON text, moved on by reading values and signs."""

    def __init__(self, text: str):
        self.text, self.space = text, re.compile(r"[ \t\n\r]*")
        self.decode = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_refuse).raw_decode
        self.at = self.space.match(text).end()

    def sees(self, sign: str) -> bool:
        return self.text.startswith(sign, self.at)

    def take(self, signs: str) -> str:
        """Read one of ``signs`` and the white space after it."""
        sign = self.text[self.at : self.at + 1]
        if not sign or sign not in signs:
            raise ValueError(f"expected one of {signs} at character {self.at}")
        self.at = self.space.match(self.text, self.at + 1).end()
        return sign

    def value(self):
        value, self.at = self.decode(self.text, self.at)
        self.at = self.space.match(self.text, self.at).end()
        return value

    def items(self, brackets: str) -> Iterator[None]:
        """Stop at each item of an object or array; the caller reads it before going on."""
        self.take(brackets[0])
        if self.sees(brackets[1]):
            self.take(brackets[1])
            return
        yield
        while self.take("," + brackets[1]) == ",":
            yield


def _elements(scan: _Scanner) -> Iterator[tuple]:
    """Each element of the ticket arrays and where it starts; raises where the text stops being well-formed."""
    if not scan.sees("{"):
        scan.value()  # a document of another kind holds no tickets
    else:
        for _ in scan.items("{}"):
            if not scan.sees('"'):
                raise ValueError(f"expected a key at character {scan.at}")
            key = scan.value()
            scan.take(":")
            if key != ARRAY_KEY or not scan.sees("["):
                scan.value()
                continue
            for _ in scan.items("[]"):
                start = scan.at
                yield start, scan.value()
    if scan.at != len(scan.text):
        raise ValueError(f"more text after the document, at character {scan.at}")


def iter_records(body: str) -> Iterator[tuple]:
    """The records of one body; raises where the body stops being well-formed."""
    for _, element in _elements(_Scanner(body.removeprefix("\ufeff"))):
        yield tuple(_text(element.get(c)) if isinstance(element, dict) else None for c in TICKET_COLUMNS)


def cut_body(body: str, size: int) -> Iterator[tuple[int, str]]:
    """Pieces of about ``size`` characters, each an envelope of its own, with the records before each.

    A body that is not well-formed stays whole, as does one without tickets.
    """
    pieces, start, before, records = [], None, 0, 0
    try:
        scan = _Scanner(body.removeprefix("\ufeff"))
        for at, _ in _elements(scan):
            start = at if start is None else start
            records += 1
            if scan.at - start >= size:
                pieces.append((before, start, scan.at))
                start, before = None, records
            end = scan.at
    except DAMAGE:
        pieces, start = [], None
    if start is not None:
        pieces.append((before, start, end))
    for before, start, end in pieces:
        yield before, f'{{"{ARRAY_KEY}": [{scan.text[start:end]}]}}'
    if not pieces:
        yield 0, body


def read_body(file_name: str, body: str) -> Iterator[tuple]:
    """The rows of one file."""
    return bodies.document_rows(file_name, partial(iter_records, body), len(TICKET_COLUMNS), DAMAGE)


READERS = {"speeding_tickets": bodies.Format(read_body, TICKET_COLUMNS, cut_body)}


def parse_ticket_files(files: DataFrame, on_error: str = "null", piece_chars: int = bodies.PIECE_CHARS) -> DataFrame:
    """Rows of the files (file_name, body): one per file, with status 'corrupt' if need be, and one per record."""
    return bodies.parse_bodies(files.withColumn("entity", F.lit("speeding_tickets")), READERS, on_error, piece_chars)


def ticket_rows(parsed: DataFrame) -> DataFrame:
    """Bronze ticket rows: one per element of each well-formed file's array."""
    return parsed.where(F.col("status") == bodies.RECORD).select(*TICKET_COLUMNS, "source_file")
