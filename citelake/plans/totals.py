"""Gold tables kept current from stored totals, so that no ticket is read twice.

Every gold figure is a sum over tickets by officer, by month or by plate. These sums are stored; the tickets
of newly landed files are summed alone and added to them. People and vehicles can change what old tickets
count for, so the gold tables are then built from the totals and all people and vehicles. Totals, the list
of counted files and the gold tables are published as one version: a load that stops midway counts nothing,
and running it again counts each file once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelake.functions.patterns import entity_of
from citelake.operators import gold, ranking, silver
from citelake.plans.store import LakeStore
from citelake.sources.bodies import RECORD
from citelake.sources.landing import parse_landing_files
from citelake.sources.tables import BRONZE_SCHEMAS

TOTALS = ("totals", "tickets")
COUNTED_FILES = ("totals", "files")
KEYS = ["by", "officer_id", "ticket_year", "ticket_month_str", "license_plate"]


def ticket_totals(silver_tickets: DataFrame) -> DataFrame:
    """Tickets and fees by officer, by month and by plate, from one pass: the columns of KEYS, tickets and fees."""
    keys = [F.col(c) for c in KEYS[1:]]
    officer, year, month, plate = keys
    sets = silver_tickets.groupingSets([[officer], [year, month], [plate]], *keys)
    by = F.when(F.grouping("officer_id") == 0, "officer").when(F.grouping("license_plate") == 0, "plate").otherwise("month")
    totals = sets.agg(by.alias("by"), F.count(F.lit(1)).alias("tickets"), F.sum("ticket_fee").alias("fees"))
    return totals.select(*KEYS, "tickets", "fees")


def _write_gold(store: LakeStore) -> None:
    """The three gold tables from the stored totals, people and vehicles."""
    totals, people = store.read(*TOTALS), store.read("silver", "people")
    officers, months, plates = (totals.where(F.col("by") == by) for by in ("officer", "month", "plate"))
    plates = plates.select("license_plate", "tickets", F.col("fees").alias("total_fees"))
    owners = gold.fees_by_owner(gold.with_owners(plates, store.read("silver", "automobiles"), people))
    store.write(gold.counts_by_officer(officers.select("officer_id", F.col("tickets").alias("n")), people), "gold", "officer_ticket_counts")
    store.write(months.select("ticket_year", "ticket_month_str", F.col("tickets").alias("ticket_count")), "gold", "monthly_ticket_counts")
    store.write(ranking.top_spenders_from_totals(owners), "gold", "top_spenders")


def start(store: LakeStore, people: DataFrame, automobiles: DataFrame, tickets: DataFrame) -> None:
    """Total the tickets loaded so far and build the gold tables; files named by the raw tables count as loaded."""
    raw = {"people": people, "automobiles": automobiles, "speeding_tickets": tickets}
    files = [rows.select(F.lit(entity).alias("entity"), F.col("source_file").alias("file_name")).distinct() for entity, rows in raw.items()]
    with store.load():
        store.write(reduce(DataFrame.unionByName, files), *COUNTED_FILES)
        store.write(ticket_totals(silver.clean_tickets(tickets)), *TOTALS)
        store.write(silver.clean_people(people), "silver", "people")
        store.write(silver.clean_automobiles(automobiles), "silver", "automobiles")
        _write_gold(store)


def add_files(store: LakeStore, landing_files: DataFrame) -> int:
    """Bring totals and gold tables up to date with the files not counted yet; returns how many there were."""
    named = landing_files.withColumn("entity", entity_of(F.col("file_name")))
    counted = store.read(*COUNTED_FILES)
    new = named.join(counted, ["entity", "file_name"], "left_anti").where("entity is not null")
    added = new.count()
    if not added:
        return 0
    with store.load():
        store.write(parse_landing_files(new), "landing", "new_rows", partition_by=["entity", "status"])
        rows = store.read("landing", "new_rows").where(F.col("status") == RECORD)
        raw = {e: rows.where(F.col("entity") == e).select(*schema.fieldNames()) for e, schema in BRONZE_SCHEMAS.items()}
        both = store.read(*TOTALS).unionByName(ticket_totals(silver.clean_tickets(raw["speeding_tickets"])))
        summed = both.groupBy(*KEYS).agg(F.sum("tickets").alias("tickets"), F.sum("fees").alias("fees"))
        store.write(summed, *TOTALS)
        store.write(store.read("silver", "people").unionByName(silver.clean_people(raw["people"])), "silver", "people")
        cars = silver.clean_automobiles(raw["automobiles"])
        store.write(store.read("silver", "automobiles").unionByName(cars), "silver", "automobiles")
        store.write(counted.unionByName(new.select("entity", "file_name")), *COUNTED_FILES)
        _write_gold(store)
    return added


GOLD_VALUES = {
    "officer_ticket_counts": ("officer_id", "full_name", "tickets_issued"),
    "monthly_ticket_counts": ("ticket_month_str", None, "ticket_count"),
    "top_spenders": ("person_id", "full_name", "total_fees_paid"),
}


def gold_changes(store: LakeStore, before: int, after: int) -> DataFrame:
    """Gold rows that appear, disappear or change between two versions: table_name, id, name, old_value, new_value."""
    changes = []
    for table, (key, name, value) in GOLD_VALUES.items():
        sides = [
            store.at(version).read("gold", table).select(
                F.col(key).alias("id"),
                (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
                (F.col(value) if side == "old" else F.lit(None).cast("long")).alias("old_value"),
                (F.col(value) if side == "new" else F.lit(None).cast("long")).alias("new_value"),
            )
            for side, version in (("old", before), ("new", after))
        ]
        paired = sides[0].unionByName(sides[1]).groupBy("id", "name").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
        changes.append(paired.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, changes)
