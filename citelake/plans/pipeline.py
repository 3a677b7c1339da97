"""The bronze -> silver -> gold refresh.

Bronze loads the landed batch files of each entity, silver cleans the bronze
tables and gold aggregates silver into the three answer tables. Each step
reads its inputs from storage, replaces its output tables and reports what it
wrote; the reports are small driver-side summaries of observed metrics, never
the data itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citelake.functions.patterns import entity_of
from citelake.operators import gold, ranking, silver, trends
from citelake.plans.store import LakeStore
from citelake.sources.bodies import CORRUPT, FILE, MALFORMED, RECORD
from citelake.sources.landing import parse_landing_files, read_landing, unpack_archives, zip_archives
from citelake.sources.tables import BRONZE_SCHEMAS
from citelake.sources.validate import file_results

BRONZE, SILVER, GOLD, ANSWERS, QUARANTINE = "bronze", "silver", "gold", "answers", "quarantine"
ENTITIES = ("people", "automobiles", "speeding_tickets")


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _run_together(tasks: list) -> list:
    """Run independent write jobs concurrently (Spark schedules jobs from several threads).

    Results come back in task order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


# Bronze


def load_bronze(
    store: LakeStore, landing_files: DataFrame, loaded: dict[str, DataFrame] | None = None, entities: tuple[str, ...] = ENTITIES
) -> DataFrame:
    """Replace the bronze tables of ``entities`` with the landed files' records; one report row per entity.

    One pass reads all bodies, and one write deals their rows out by entity and status: the bronze tables and the
    quarantine are parts of it. ``loaded`` optionally maps an entity to rows loaded earlier, which are kept.
    """
    rows = parse_landing_files(landing_files.where(entity_of(F.col("file_name")).isin(*entities)))
    for entity, earlier in (loaded or {}).items():
        if entity in entities:
            kept = earlier.select(F.lit(entity).alias("entity"), F.lit(RECORD).alias("status"), *BRONZE_SCHEMAS[entity].fieldNames())
            rows = rows.unionByName(kept, allowMissingColumns=True)
    tables: dict = {(QUARANTINE, "files"): (f"status = '{CORRUPT}'", ["entity", "source_file", "raw_record"])}
    tables |= {(BRONZE, e): (f"entity = '{e}' and status = '{RECORD}'", BRONZE_SCHEMAS[e].fieldNames()) for e in entities}
    if "people" in entities:
        rejected = ["source_file", "record_no", "n_fields", "raw_record"]
        tables[QUARANTINE, "people"] = f"entity = 'people' and status = '{MALFORMED}'", rejected
    store.write(rows, "landing", "rows", partition_by=["entity", "status"], parts=tables)
    # Counts by partition values, which Parquet's footers answer.
    counts = {(r["entity"], r["status"]): r["count"] for r in store.read("landing", "rows").groupBy("entity", "status").count().collect()}
    report = [
        (e, counts.get((e, FILE), 0) + counts.get((e, CORRUPT), 0), *[counts.get((e, s), 0) for s in (RECORD, CORRUPT, MALFORMED)])
        for e in entities
    ]
    return _report(store.spark, report, BRONZE_REPORT_SCHEMA)


BRONZE_REPORT_SCHEMA = "entity string, files bigint, rows bigint, corrupt_files bigint, malformed_rows bigint"


def load_archives(store: LakeStore, archives: DataFrame) -> DataFrame:
    """Unpack zipped deliveries into a landing table and rebuild the bronze tables from it.

    One row per archive member: archive, member, entity, status (loaded, skipped or corrupt) and records loaded.
    """
    with store.load():
        store.write(unpack_archives(archives), "landing", "members")
        members = store.read("landing", "members")
        load_bronze(store, members.where("file_name is not null").select("file_name", "body"))
        read = file_results(store.read("landing", "rows"))
    status = F.coalesce("problem", F.when(F.col("corrupt"), F.lit("corrupt")).otherwise("loaded"))
    named = entity_of(F.substring_index("member", "/", -1))
    entity = F.when(F.col("problem").isNull() | (F.col("problem") == "corrupt"), named)
    return members.drop("body").join(read, "file_name", "left").select(
        "archive", "member", entity.alias("entity"), status.alias("status"), F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


# Silver

_CLEANERS = {
    "people": silver.clean_people,
    "automobiles": silver.clean_automobiles,
    "speeding_tickets": silver.clean_tickets,
}


def clean_entity(store: LakeStore, entity: str, raw: DataFrame) -> dict:
    """Clean one raw table into its silver table; report rows in, rows written and (people) officers.

    For tickets the distinct ticket years written are reported too, taken
    from the same write by a set-collecting metric over a few dozen years.
    """
    seen_in = Observation(f"in.{entity}")
    cleaned = _CLEANERS[entity](raw.observe(seen_in, F.count(F.lit(1)).alias("rows")))
    metrics = None
    if entity == "people":
        metrics = {"officers": F.count_if(F.col("is_officer"))}
    elif entity == "speeding_tickets":
        metrics = {"years": F.array_sort(F.collect_set("ticket_year"))}
    written = store.write(cleaned, SILVER, entity, metrics=metrics)
    return {"table_name": entity, "rows_in": seen_in.get["rows"], **written}


def refresh_silver(store: LakeStore, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
    """Clean each bronze table into its silver table; report rows in, rows written and officers."""
    def clean(entity: str):
        raw = bronze[entity] if bronze else store.read(BRONZE, entity)
        report = clean_entity(store, entity, raw)
        return (entity, report["rows_in"], report["rows"], report.get("officers"))

    rows = _run_together([lambda e=entity: clean(e) for entity in ENTITIES])
    return _report(store.spark, rows, "table_name string, rows_in bigint, rows bigint, officer_count bigint")


# Gold


def refresh_gold(store: LakeStore) -> DataFrame:
    """Build the three gold tables from stored silver; report rows written per table."""
    people = store.read(SILVER, "people")
    autos = store.read(SILVER, "automobiles")
    tickets = store.read(SILVER, "speeding_tickets")
    outputs = {
        "officer_ticket_counts": gold.officer_ticket_counts(tickets, people),
        "monthly_ticket_counts": gold.monthly_ticket_counts(tickets),
        "top_spenders": ranking.top_spenders(tickets, autos, people),
    }
    rows = _run_together([lambda n=name, d=df: (n, store.write(d, GOLD, n)["rows"]) for name, df in outputs.items()])
    return _report(store.spark, rows, "table_name string, rows bigint")


# Answers


def answer_questions(store: LakeStore) -> DataFrame:
    """Write the answer tables from stored gold and return the spender report.

    Rankings are recomputed from the stored gold tables; the order of rows
    in storage is never relied on.
    """
    officer_counts = store.read(GOLD, "officer_ticket_counts")
    monthly = store.read(GOLD, "monthly_ticket_counts")
    answers = {
        "top_officer": ranking.top_officers(officer_counts, k=1),
        "top_officers": ranking.top_officers(officer_counts, k=5),
        "top_months": ranking.top_months(monthly, k=3),
        "months_ranked": ranking.top_months(monthly, k=20),
        "yearly_totals": trends.yearly_totals(monthly),
    }
    answers["spender_report"] = ranking.spender_report(store.read(GOLD, "top_spenders"))
    _run_together([lambda n=name, d=df: store.write(d, ANSWERS, n) for name, df in answers.items()])
    return store.read(ANSWERS, "spender_report").orderBy("rank")


def refresh_all(store: LakeStore, landing_files: DataFrame, loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Landing batches to bronze, silver, gold and the answers, as one version; returns the spender report."""
    with store.load():
        rebuild(store, landing_files, loaded)
        return answer_questions(store)


# Audit


def layer_audit(people: DataFrame, automobiles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Row counts of every bronze, silver and gold table, and the officers in silver people.

    One aggregate per raw table counts its bronze rows, those that silver keeps, and the officers among them.
    """
    raw = {"people": people, "automobiles": automobiles, "speeding_tickets": tickets}
    cleaned = {entity: _CLEANERS[entity](rows) for entity, rows in raw.items()}
    built = {
        "officer_ticket_counts": gold.officer_ticket_counts(cleaned["speeding_tickets"], cleaned["people"]),
        "monthly_ticket_counts": gold.monthly_ticket_counts(cleaned["speeding_tickets"]),
        "top_spenders": ranking.top_spenders(cleaned["speeding_tickets"], cleaned["automobiles"], cleaned["people"]),
    }

    def line(layer: str, table: str, rows: Column, officers: Column | None = None) -> Column:
        found = F.lit(None) if officers is None else officers
        return F.struct(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), rows.alias("row_count"), found.cast("long").alias("officer_count"))

    counts = []
    for entity, rows in raw.items():
        kept = reduce(Column.__and__, [F.col(c).isNotNull() for c in silver.REQUIRED_KEYS[entity]])
        officer = silver.is_officer_expr(silver.normalize_profession(F.col("profession")), silver.OFFICER_PROFESSION) if entity == "people" else None
        total = rows.agg(
            F.count(F.lit(1)).alias("bronze"),
            F.count_if(kept).alias("silver"),
            (F.lit(None) if officer is None else F.count_if(kept & officer)).alias("officers"),
        )
        officers = None if officer is None else F.col("officers")
        counts.append(total.select(F.inline(F.array(line(BRONZE, entity, F.col("bronze")), line(SILVER, entity, F.col("silver"), officers)))))
    for table, rows in built.items():
        counts.append(rows.agg(F.count(F.lit(1)).alias("gold")).select(F.inline(F.array(line(GOLD, table, F.col("gold"))))))
    return reduce(DataFrame.unionByName, counts)


# Versions

#: The tables of the three layers.
LAYER_TABLES = [
    *[(layer, entity) for layer in (BRONZE, SILVER) for entity in ENTITIES],
    *[(GOLD, table) for table in ("officer_ticket_counts", "monthly_ticket_counts", "top_spenders")],
]


def version_changes(store: LakeStore, version: int, before: int | None = None) -> DataFrame:
    """Per table of the three layers: its rows in a version, and how many it has gained and lost since another one.

    Columns: layer, table_name, row_count, added, removed. Without ``before`` every row is new.
    """
    versions = [version] if before is None else [before, version]
    return version_history(store, versions).where(F.col("version") == len(versions)).drop("version")


def version_history(store: LakeStore, versions: list[int]) -> DataFrame:
    """The changes of each version against the one listed before it; ``version`` counts from 1 in that order.

    Rows are compared in all columns, null equal to null, and copies count. Content that several versions
    share is read once, and of each row only a digest of 128 bits is shuffled.
    """
    return reduce(DataFrame.unionByName, [_table_history(store, versions, *table) for table in LAYER_TABLES])


def _table_history(store: LakeStore, versions: list[int], layer: str, table: str) -> DataFrame:
    places = [store.at(version).place(layer, table) for version in versions]
    holds = [places.index(place) for place in places]  # per version, the first one with the same content
    contents = []
    for content in sorted(set(holds)):
        rows = store.at(versions[content]).read(layer, table)
        columns = [F.col(c) for c in rows.columns]
        columns += [c.isNull() for c in columns]  # hashes skip nulls
        contents.append(rows.select(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"), F.lit(content).alias("content")))
    copies = reduce(DataFrame.unionByName, contents).groupBy("a", "b").agg(
        *[F.count_if(F.col("content") == content).alias(f"n{content}") for content in sorted(set(holds))]
    )
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    lines = []
    for i, content in enumerate(holds):
        now, earlier = F.col(f"n{content}"), F.col(f"n{holds[i - 1]}") if i else F.lit(0)
        lines.append(
            F.struct(
                F.lit(i + 1).alias("version"),
                F.lit(layer).alias("layer"),
                F.lit(table).alias("table_name"),
                total(now).alias("row_count"),
                total(F.greatest(now - earlier, F.lit(0))).alias("added"),
                total(F.greatest(earlier - now, F.lit(0))).alias("removed"),
            )
        )
    return copies.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


def rebuild(store: LakeStore, landing_files: DataFrame, loaded: dict[str, DataFrame] | None = None) -> None:
    """Replace the tables of all three layers, as one version."""
    with store.load():
        load_bronze(store, landing_files, loaded)
        refresh_silver(store)
        refresh_gold(store)


# Delivery folders


def load_folder(store: LakeStore, folder: str) -> DataFrame:
    """Load a folder of batch files, loose and zipped, rebuild all layers from it and answer the three questions.

    Returns question, rank, id, name and amount: 1 the officer with the most tickets, 2 the three busiest months,
    3 the ten owners charged most. Damaged files stay out of the tables: quarantine/files and landing/members
    list them, quarantine/people the malformed records.
    """
    with store.load():
        store.write(unpack_archives(zip_archives(store.spark, folder)), "landing", "members")
        members = store.read("landing", "members").where("file_name is not null")
        rebuild(store, read_landing(store.spark, folder, include_archives=False).unionByName(members.select("file_name", "body")))
        answers = [
            (ranking.top_officers(store.read(GOLD, "officer_ticket_counts"), 1), "officer_id", "full_name", "tickets_issued"),
            (ranking.top_months(store.read(GOLD, "monthly_ticket_counts"), 3), None, "ticket_month_str", "ticket_count"),
            (store.read(GOLD, "top_spenders"), "person_id", "full_name", "total_fees_paid"),
        ]
    rows = [
        answer.select(
            F.lit(question).alias("question"),
            "rank",
            (F.col(key) if key else F.lit(None).cast("string")).alias("id"),
            F.col(name).alias("name"),
            F.col(amount).alias("amount"),
        )
        for question, (answer, key, name, amount) in enumerate(answers, 1)
    ]
    return reduce(DataFrame.unionByName, rows)


def overwrite_roundtrip(store: LakeStore, monthly: DataFrame) -> DataFrame:
    """Write a gold table twice to one location and read it back: reruns replace, never append."""
    store.write(monthly, GOLD, "monthly_ticket_counts")
    store.write(monthly, GOLD, "monthly_ticket_counts")
    return store.read(GOLD, "monthly_ticket_counts")
