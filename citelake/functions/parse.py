"""Strict parsers for the raw text columns.

Every parser returns null for text that does not have the exact expected form,
so dirty values never fail a job. A regular-expression guard pins the shape
(Spark's datetime patterns alone accept, for example, longer years) and the
``try_`` functions reject impossible dates such as 30 February.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
BIRTH_DATE_FORMAT = "yyyy-MM-dd"

_TICKET_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
_INT_SHAPE = r"^\s*[+-]?\d+\s*$"

# Spellings of a boolean zone flag, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")


def parse_ticket_time(c: Column) -> Column:
    """Wall-clock timestamp from exactly ``yyyy-MM-dd HH:mm:ss``; null otherwise."""
    return F.when(
        c.rlike(_TICKET_TIME_SHAPE), F.try_to_timestamp(c, F.lit(TICKET_TIME_FORMAT))
    )


def parse_birth_date(c: Column) -> Column:
    """Date from exactly ``yyyy-MM-dd`` naming a real day; null otherwise."""
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, BIRTH_DATE_FORMAT))


def parse_model_year(c: Column) -> Column:
    """Integer from an optional sign and digits, surrounding whitespace ignored.

    ``2015.0``, ``n/a``, ``20l5`` and ``""`` give null, as does a value outside
    the int range.
    """
    return F.when(c.rlike(_INT_SHAPE), F.trim(F.regexp_replace(c, r"\s", "")).try_cast("int"))


# Whitespace removed around a flag before it is matched.
_FLAG_WHITESPACE = " \t\n\r\f\u000b"


def parse_flag(c: Column) -> Column:
    """Boolean zone flag from its text, trimmed and case-insensitive; null if unknown."""
    t = F.lower(F.btrim(c, F.lit(_FLAG_WHITESPACE)))
    return (
        F.when(t.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(t.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
