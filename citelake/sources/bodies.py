"""One pass over batch files of any entity: each body read record by record into rows of text.

A format module gives a reader, a generator of one body's rows. The row of the file itself comes first and
says whether it is corrupt, so file counts, quarantined records and data rows all come from the same pass.
Readers run in Python workers, because the rules of the three formats (a quoted line break, an element's exact name, a
number as written) are beyond what Spark's readers offer for text held in a column.

A large body is first cut between records, into pieces that are bodies of their own, and the pieces are dealt out.
So one large file is parsed by many tasks, and no task parses more than its share of the bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

FILE, RECORD, MALFORMED, CORRUPT = "file", "ok", "malformed", "corrupt"

#: What every row says besides its entity's columns.
ABOUT_FIELDS = {
    "source_file": "string",
    "record_no": "bigint",
    "status": "string",
    "n_fields": "int",
    "header_reordered": "boolean",
    "raw_record": "string",
}
FLUSH_ROWS = 20_000
#: Bodies of more characters are cut into pieces of about this length.
PIECE_CHARS = 1 << 20


class Format(NamedTuple):
    """How bodies of one entity are read.

    ``read(file_name, body)`` yields the rows of a body. ``cut(body, size)`` yields its pieces with the number of
    records before each; reading every piece gives the records of the whole body.
    """

    read: Callable[[str, str], Iterator[tuple]]
    columns: tuple[str, ...]
    cut: Callable[[str, int], Iterator[tuple[int, str]]]

# The readers run in Python workers, which may not have this package on their path; functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def document_rows(file_name: str, records: Callable[[], Iterator[tuple]], n_columns: int, errors: tuple) -> Iterator[tuple]:
    """Rows of a document that loads whole or not at all: it is read once to check it and once for its records."""
    nothing = (None,) * n_columns
    try:
        for _ in records():
            pass
    except errors as problem:
        yield (file_name, 0, CORRUPT, None, None, str(problem), *nothing)
        return
    yield (file_name, 0, FILE, None, None, None, *nothing)
    for n, values in enumerate(records(), 1):
        yield (file_name, n, RECORD, None, None, None, *values)


def deal_out(files: DataFrame, formats: dict[str, Format], piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The files (file_name, body, entity) as pieces of bounded length, spread over the tasks: before, the records ahead."""
    names = ["file_name", "body", "entity", "before"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = pc.fill_null(pc.less_equal(pc.utf8_length(batch.column(1)), piece_chars), True)
            whole = batch.filter(small)
            yield pa.RecordBatch.from_arrays([*whole.columns, pa.array([0] * whole.num_rows, pa.int64())], names=names)
            large = batch.filter(pc.invert(small))
            for i in range(large.num_rows):
                file_name, body, entity = (column[i].as_py() for column in large.columns)
                for before, piece in formats[entity].cut(body, piece_chars):
                    yield pa.RecordBatch.from_pylist([{"file_name": file_name, "body": piece, "entity": entity, "before": before}])

    pieces = files.select(*names[:3]).mapInArrow(cut, "file_name string, body string, entity string, before bigint")
    return pieces.repartition("file_name", "before")


def parse_bodies(files: DataFrame, formats: dict[str, Format], on_error: str = "null", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Rows of the files (file_name, body, entity): entity, the fields about each row, and all entities' columns.

    A null body is read as an empty one. ``on_error='fail'`` stops the job on the first corrupt file or malformed
    record.
    """
    columns = list(dict.fromkeys(c for kind in formats.values() for c in kind.columns))
    fields = {"entity": "string", **ABOUT_FIELDS, **dict.fromkeys(columns, "string")}
    n_about = len(ABOUT_FIELDS)
    arrow_types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    places = {e: [kind.columns.index(c) + n_about if c in kind.columns else None for c in columns] for e, kind in formats.items()}

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i in range(batch.num_rows):
            file_name, body, entity, before = (column[i].as_py() for column in batch.columns)
            for row in formats[entity].read(file_name, body or ""):
                if before and row[2] == FILE:
                    continue  # the first piece speaks for the file
                row = (row[0], row[1] + before, *row[2:])
                if on_error == "fail" and row[2] in (CORRUPT, MALFORMED):
                    raise ValueError(f"{row[2]} record {row[1]} in {file_name}: {row[5]}")
                yield (entity, *row[:n_about], *[None if p is None else row[p] for p in places[entity]])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, arrow_types[t]) for c, t in zip(zip(*rows), fields.values())], names=list(fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in rows_of(batch):
                rows.append(row)
                if len(rows) >= FLUSH_ROWS:
                    yield to_batch(rows)
                    rows = []
        if rows:
            yield to_batch(rows)

    return deal_out(files, formats, piece_chars).mapInArrow(parse, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
