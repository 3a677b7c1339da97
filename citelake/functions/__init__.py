"""Column expressions shared by the cleaning, reporting and ingest operators."""

from citelake.functions.fees import FEE_BASE, FEE_BOTH_ZONES, FEE_ONE_ZONE, fee_expr
from citelake.functions.parse import (
    parse_birth_date,
    parse_flag,
    parse_model_year,
    parse_ticket_time,
)
from citelake.functions.patterns import ENTITY_PATTERNS, entity_of, entity_regex
from citelake.functions.text import name_key, trim_spaces

__all__ = [
    "ENTITY_PATTERNS",
    "FEE_BASE",
    "FEE_BOTH_ZONES",
    "FEE_ONE_ZONE",
    "entity_of",
    "entity_regex",
    "fee_expr",
    "name_key",
    "parse_birth_date",
    "parse_flag",
    "parse_model_year",
    "parse_ticket_time",
    "trim_spaces",
]
