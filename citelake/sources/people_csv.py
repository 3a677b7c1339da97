"""People batches: pipe-separated CSV bodies parsed into text rows.

Spark's CSV reader works on files, not on text held in a column, and it
cannot match columns by header name per file. The bodies are therefore
parsed with Python's ``csv`` module: Spark spreads the files over the
executors and each task reads them record by record. Besides data rows the
reader emits one 'file' row per file and
'malformed' rows (wrong field count, or a quote left open at the end of the
file), so quarantine and file validation come from the same single pass.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.sources.bodies import FILE, MALFORMED, PIECE_CHARS, RECORD, Format, parse_bodies
from citelake.sources.tables import PEOPLE_COLUMNS

# The parser runs in Python workers, which may not have this package on their
# path; its functions travel with the task by value instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _guard_returns(body: str) -> tuple[str, str]:
    """The body with a stand-in, which it lacks, for carriage returns that end no line; csv takes those for line ends."""
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body) if "\r" in body else ""
    return (re.sub("\r(?!\n)", stand_in, body) if stand_in else body), stand_in


def _records(body: str, sep: str, quote: str):
    """Yield (fields, raw text) per record; fields are None where the quoting is broken.

    Records end at LF or CRLF only. A quote left open at the end of the body makes one broken record of
    the rest; any other quoting error spoils only the record it occurs in. Fields have no length limit.
    """
    csv.field_size_limit(sys.maxsize)
    lines, stand_in = _guard_returns(body)
    taken: list[str] = []

    def feed():
        for match in re.finditer(r"[^\n]*\n|[^\n]+\Z", lines):
            taken.append(match[0])
            yield match[0]

    restore = (lambda text: text.replace(stand_in, "\r")) if stand_in else (lambda text: text)
    reader = csv.reader(feed(), delimiter=sep, quotechar=quote, doublequote=True, strict=True)
    while True:
        taken.clear()
        try:
            fields = [restore(f) for f in next(reader)]
        except StopIteration:
            return
        except csv.Error:
            fields = None
        yield fields, restore("".join(taken)).removesuffix("\n").removesuffix("\r")


def parse_people_body(file_name: str, body: str, sep: str = "|", quote: str = '"') -> list[tuple]:
    """Parse one CSV body into output tuples with ABOUT_FIELDS and the people columns."""
    return list(iter_people_body(file_name, body, sep, quote))


def iter_people_body(file_name: str, body: str, sep: str = "|", quote: str = '"'):
    """Yield output tuples of one CSV body, record by record, with ABOUT_FIELDS and the people columns."""
    none_fields = (None,) * len(PEOPLE_COLUMNS)
    if body.startswith("\ufeff"):
        body = body[1:]
    records = ((fields, raw) for fields, raw in _records(body, sep, quote) if fields is None or fields)
    header, header_raw = next(records, ([], None))
    if not header:
        # Without column names no record can be read: the whole file goes to quarantine.
        yield (file_name, 0, FILE, 0, False, None, *none_fields)
        if header is None:
            for n, (fields, raw) in enumerate([(None, header_raw), *records]):
                yield (file_name, n, MALFORMED, None if fields is None else len(fields), None, raw, *none_fields)
        return
    positions = {name: i for i, name in enumerate(header)}
    index = [positions.get(c) for c in PEOPLE_COLUMNS]
    reordered = sorted(header) == sorted(PEOPLE_COLUMNS) and list(header) != list(PEOPLE_COLUMNS)
    yield (file_name, 0, FILE, len(header), reordered, None, *none_fields)
    for n, (fields, raw) in enumerate(records, 1):
        if fields is None or len(fields) != len(header):
            yield (file_name, n, MALFORMED, None if fields is None else len(fields), None, raw, *none_fields)
        else:
            values = tuple((fields[i] or None) if i is not None else None for i in index)
            yield (file_name, n, RECORD, len(fields), None, None, *values)


def cut_people_body(body: str, size: int, sep: str = "|", quote: str = '"'):
    """Yield pieces of about ``size`` characters with the records before each; every piece starts with the header.

    Only a reader of the quotes knows which line breaks end a record, so the records are passed over once here,
    without keeping their fields. A body without a readable header stays whole.
    """
    csv.field_size_limit(sys.maxsize)
    text = body.removeprefix("\ufeff")
    source = io.StringIO(_guard_returns(text)[0], newline="\n")
    reader = csv.reader(source, delimiter=sep, quotechar=quote, doublequote=True, strict=True)
    header, start, before, records = None, 0, 0, 0
    while True:
        try:
            fields = next(reader)
        except StopIteration:
            break
        except csv.Error:
            fields = None
        end = source.tell()
        if header is None:
            if fields is None:
                break
            header = text[:end] if fields else None
            continue
        records += fields is None or bool(fields)
        if end - start >= size and records > before:
            yield before, (header if start else "") + text[start:end]
            start, before = end, records
    if start < len(text):
        yield before, (header if start else "") + text[start:]


READERS = {"people": Format(iter_people_body, PEOPLE_COLUMNS, cut_people_body)}


def parse_people_files(
    files: DataFrame, sep: str = "|", quote: str = '"', on_error: str = "null", piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Parse (file_name, body) rows into file, data ('ok') and 'malformed' rows.

    ``on_error='fail'`` stops the job on the first malformed record instead of quarantining it.
    """
    read, cut = (partial(step, sep=sep, quote=quote) for step in (iter_people_body, cut_people_body))
    return parse_bodies(files.withColumn("entity", F.lit("people")), {"people": Format(read, PEOPLE_COLUMNS, cut)}, on_error, piece_chars)


def people_rows(parsed: DataFrame) -> DataFrame:
    """Bronze people rows: the parsed data rows with their source file."""
    return parsed.where(F.col("status") == RECORD).select(*PEOPLE_COLUMNS, "source_file")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Malformed records with their file name, record number and raw text."""
    return parsed.where(F.col("status") == MALFORMED).select("source_file", "record_no", "n_fields", "raw_record")
