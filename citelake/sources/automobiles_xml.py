"""Vehicle batches: XML bodies read event by event, so that no tree of a file is ever built.

Each ``<automobile>`` directly below the ``<automobiles>`` root is a record. Element names count exactly as
written, a repeated element keeps its first occurrence, surrounding spaces are kept, a missing element is
null and an empty one is ''. A body that is not one well-formed document with this root is corrupt.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from xml.parsers import expat

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.sources import bodies
from citelake.sources.tables import AUTOMOBILE_COLUMNS

ROOT_TAG = "automobiles"
RECORD_TAG = "automobile"
CHUNK = 1 << 16
DAMAGE = (expat.ExpatError, ValueError)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Records:
    """Collects the records that end while the parser is fed."""

    def __init__(self):
        self.depth, self.done, self.record, self.field = 0, [], None, None
        self.on_record = lambda: None

    def start(self, tag: str, _attributes: dict) -> None:
        if self.depth == 0 and tag != ROOT_TAG:
            raise ValueError(f"the root is <{tag}>")
        if self.depth == 1 and tag == RECORD_TAG:
            self.record = {}
            self.on_record()
        elif self.depth == 2 and self.record is not None and tag in AUTOMOBILE_COLUMNS and tag not in self.record:
            self.field = self.record[tag] = []
        else:
            self.field = None  # a field's text ends where an element begins inside it
        self.depth += 1

    def text(self, data: str) -> None:
        if self.field is not None:
            self.field.append(data)

    def end(self, _tag: str) -> None:
        self.depth -= 1
        self.field = None
        if self.depth == 1 and self.record is not None:
            self.done.append(tuple("".join(self.record[c]) if c in self.record else None for c in AUTOMOBILE_COLUMNS))
            self.record = None


def iter_records(body: str, starts: list[int] | None = None) -> Iterator[tuple]:
    """The records of one body; raises where the body stops being well-formed.

    ``starts`` collects where each record starts, in bytes of the body's UTF-8 text.
    """
    parser, records = expat.ParserCreate(), _Records()
    if starts is not None:
        records.on_record = lambda: starts.append(parser.CurrentByteIndex)
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = records.start, records.end, records.text
    for i in range(0, len(body), CHUNK):
        parser.Parse(body[i : i + CHUNK])
        yield from records.done
        records.done.clear()
    parser.Parse("", True)


def cut_body(body: str, size: int) -> Iterator[tuple[int, str]]:
    """Pieces of about ``size`` bytes, each a document with the body's own prolog, with the records before each.

    A body that is not well-formed stays whole, as does one that declares entities, whose records may have no place
    of their own in the text.
    """
    starts: list[int] = []
    try:
        for _ in iter_records(body, starts):
            pass
    except DAMAGE:
        starts = []
    if not starts or "<!ENTITY" in body:
        yield 0, body
        return
    text, end_tag = body.encode(), f"</{ROOT_TAG}>".encode()
    prolog, first = text[: starts[0]], 0
    for n, at in enumerate(starts):
        if at - starts[first] >= size:
            yield first, (prolog + text[starts[first] : at] + end_tag).decode()
            first = n
    yield first, (prolog + text[starts[first] :]).decode()


def read_body(file_name: str, body: str) -> Iterator[tuple]:
    """The rows of one file."""
    return bodies.document_rows(file_name, partial(iter_records, body), len(AUTOMOBILE_COLUMNS), DAMAGE)


READERS = {"automobiles": bodies.Format(read_body, AUTOMOBILE_COLUMNS, cut_body)}


def parse_automobile_files(files: DataFrame, on_error: str = "null", piece_chars: int = bodies.PIECE_CHARS) -> DataFrame:
    """Rows of the files (file_name, body): one per file, with status 'corrupt' if need be, and one per record."""
    return bodies.parse_bodies(files.withColumn("entity", F.lit("automobiles")), READERS, on_error, piece_chars)


def automobile_rows(parsed: DataFrame) -> DataFrame:
    """Bronze vehicle rows: one per <automobile> record of a well-formed file."""
    return parsed.where(F.col("status") == bodies.RECORD).select(*AUTOMOBILE_COLUMNS, "source_file")
