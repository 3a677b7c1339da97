"""The ticket fee schedule.

A ticket costs a base fee, more when it was issued in a school zone or a
construction work zone, and most when both apply. A flag that is null counts
as not set, so the fee is never null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee schedule in whole dollars: base ticket, one zone (school or work), both zones.
FEE_BASE = 30
FEE_ONE_ZONE = 60
FEE_BOTH_ZONES = 120


def fee_expr(
    school_zone: Column,
    work_zone: Column,
    base: int = FEE_BASE,
    one_zone: int = FEE_ONE_ZONE,
    both_zones: int = FEE_BOTH_ZONES,
) -> Column:
    """Fee of a ticket from its two boolean zone flags; null flags price as false."""
    school = F.coalesce(school_zone, F.lit(False))
    work = F.coalesce(work_zone, F.lit(False))
    return (
        F.when(school & work, F.lit(both_zones))
        .when(school | work, F.lit(one_zone))
        .otherwise(F.lit(base))
        .cast("int")
    )
