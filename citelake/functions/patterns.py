"""Batch file name patterns of the three entities.

Files land in one flat folder and their names say what they hold. A file is
selected for an entity when its whole name matches the entity's glob, where
``*`` is any run of characters without ``/``; matching is case-sensitive and
names starting with ``.`` or ``_`` (hidden or system files) are never taken.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Glob of each entity's batch files, by entity name.
ENTITY_PATTERNS = {
    "people": "*_people_*.csv",
    "automobiles": "*_automobiles_*.xml",
    "speeding_tickets": "*_speeding_tickets_*.json",
}

ENTITIES = tuple(ENTITY_PATTERNS)


def entity_regex(glob: str) -> str:
    """Java regular expression matching a whole file name against a glob."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append("[^/]*")
        elif ch.isalnum() or ch == "_":
            parts.append(ch)
        else:
            parts.append("\\" + ch)
    return "^(?![._])" + "".join(parts) + "\\z"


def entity_of(file_name: Column) -> Column:
    """Entity whose pattern selects the file name, or null when none does."""
    expr = F.lit(None).cast("string")
    for entity in reversed(ENTITIES):
        expr = F.when(file_name.rlike(entity_regex(ENTITY_PATTERNS[entity])), F.lit(entity)).otherwise(expr)
    return expr
