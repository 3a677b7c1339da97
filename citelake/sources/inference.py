"""Optional type inference for text columns.

Bronze keeps every value as text. When typed columns are wanted instead,
``infer_types`` finds, in one aggregation pass over all rows, the narrowest
type that every non-null value of a column parses as, and ``apply_types``
casts the columns accordingly. Inference looks at all rows, not a sample, so
one odd value anywhere keeps a column as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate types, narrowest first; a column gets the first one all its values parse as.
CANDIDATE_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")


def _parses(c: Column, type_name: str) -> Column:
    if type_name == "boolean":
        return F.lower(c).isin("true", "false")
    if type_name in ("int", "bigint"):
        return c.rlike(r"^[+-]?\d+$") & c.try_cast(type_name).isNotNull()
    if type_name == "double":
        return c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    if type_name == "date":
        return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    if type_name == "timestamp":
        return c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & F.try_to_timestamp(
            c, F.lit("yyyy-MM-dd HH:mm:ss")
        ).isNotNull()
    raise ValueError(type_name)


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-null values, values parsing as each candidate type, and the inferred type."""
    aggs = []
    for c in columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
        for t in CANDIDATE_TYPES:
            aggs.append(F.count_if(F.col(c).isNotNull() & _parses(F.col(c), t)).alias(f"{c}__{t}"))
    stats = df.agg(*aggs)
    per_column = []
    for c in columns:
        inferred = F.lit("string")
        for t in reversed(CANDIDATE_TYPES):
            inferred = F.when((F.col(f"{c}__{t}") == F.col(f"{c}__n")) & (F.col(f"{c}__n") > 0), F.lit(t)).otherwise(
                inferred
            )
        per_column.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("values"),
                inferred.alias("inferred_type"),
            )
        )
    return stats.select(F.inline(F.array(*per_column)))


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given types with the same strict parsing used for inference."""
    out = []
    for c in df.columns:
        t = types.get(c, "string")
        col = F.col(c)
        if t == "boolean":
            out.append(F.when(_parses(col, t), F.lower(col) == "true").alias(c))
        elif t == "date":
            out.append(F.try_to_date(col, "yyyy-MM-dd").alias(c))
        elif t == "timestamp":
            out.append(F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).alias(c))
        elif t == "string":
            out.append(col)
        else:
            out.append(col.try_cast(t).alias(c))
    return df.select(*out)
