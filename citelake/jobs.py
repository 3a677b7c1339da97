"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the stored tables it needs, applies the operators and returns the
result as a DataFrame (lazily, except where the job itself writes tables).
They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.operators import dated, gold, graph, owners, quality, ranking, silver, sketches, trends
from citelake.plans import incremental, pipeline, totals
from citelake.plans.store import LakeStore
from citelake.session import session_time_zone, work_root
from citelake.sources import inference, landing, tables, tickets_json, validate

log = logging.getLogger(__name__)


def silver_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People under the silver cleaning rules (not stored)."""
    return silver.clean_people(tables.read_people(spark, base_dir))


def silver_automobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles under the silver cleaning rules (not stored)."""
    return silver.clean_automobiles(tables.read_automobiles(spark, base_dir))


def silver_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets under the silver cleaning rules, typed and priced (not stored)."""
    return silver.clean_tickets(tables.read_tickets(spark, base_dir))


def _owner_inputs(spark: SparkSession, base_dir: str):
    return silver_tickets(spark, base_dir), silver_automobiles(spark, base_dir), silver_people(spark, base_dir)


# Gold marts and the three answers


def officer_ticket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets issued per police officer (gold table behind the top-officer question)."""
    return gold.officer_ticket_counts(silver_tickets(spark, base_dir), silver_people(spark, base_dir))


def monthly_ticket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per calendar month (gold table behind the busiest-months question)."""
    return gold.monthly_ticket_counts(silver_tickets(spark, base_dir))


def ticket_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticket attributed to the registered owner of the ticketed plate."""
    return gold.ticket_owners(*_owner_inputs(spark, base_dir))


def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten owners charged the most in ticket fees."""
    return ranking.top_spenders(*_owner_inputs(spark, base_dir))


def top_spenders_trimmed_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten owners charged the most when padded ticket plates are trimmed before matching."""
    return ranking.top_spenders(*_owner_inputs(spark, base_dir), trim_ticket_plates=True)


def top_spenders_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten owners charged the most in each ticket year."""
    return ranking.top_spenders_by_year(*_owner_inputs(spark, base_dir))


def spender_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-spender list with formatted report lines."""
    return ranking.spender_report(top_spenders(spark, base_dir))


def top_officer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The officer who issued the most tickets."""
    return ranking.top_officers(officer_ticket_counts(spark, base_dir), k=1)


def top_officers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five officers who issued the most tickets."""
    return ranking.top_officers(officer_ticket_counts(spark, base_dir), k=5)


def officer_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every officer with tickets, ranked with ties sharing a rank, and their share."""
    return ranking.officer_leaderboard(officer_ticket_counts(spark, base_dir))


def officer_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per officer per month."""
    return gold.officer_monthly_counts(silver_tickets(spark, base_dir), silver_people(spark, base_dir))


def top_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three busiest months."""
    return ranking.top_months(monthly_ticket_counts(spark, base_dir), k=3)


def months_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty busiest months."""
    return ranking.top_months(monthly_ticket_counts(spark, base_dir), k=20)


# Trends


def yearly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per year from the monthly gold table, null year included."""
    return trends.yearly_totals(monthly_ticket_counts(spark, base_dir))


def peak_month_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest month of each year."""
    return trends.peak_month_by_year(monthly_ticket_counts(spark, base_dir))


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in yearly ticket volume against the previous calendar year."""
    return trends.year_over_year(yearly_totals(spark, base_dir))


def month_over_month_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in monthly ticket volume against the previous calendar month."""
    return trends.month_over_month_change(monthly_ticket_counts(spark, base_dir))


def monthly_counts_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket counts for every month of 2020-2023, zero-filled."""
    return trends.monthly_counts_calendar(silver_tickets(spark, base_dir))


def rolling_three_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month rolling ticket totals over 2020-2023."""
    return trends.rolling_three_month_counts(silver_tickets(spark, base_dir))


def seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal index of each calendar month over 2020-2023."""
    return trends.seasonal_index(silver_tickets(spark, base_dir))


def monthly_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose count is more than two standard deviations from their year's mean."""
    return trends.monthly_anomalies(monthly_counts_calendar(spark, base_dir))


def yearly_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line through the 2020-2023 yearly totals and its 2024 projection."""
    return trends.yearly_trend_fit(silver_tickets(spark, base_dir))


def monthly_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """2024 monthly forecast from a linear trend plus month-of-year effects."""
    return trends.monthly_volume_forecast(monthly_counts_calendar(spark, base_dir))


def weekday_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and fees by day of week and hour of day."""
    return trends.weekday_hour_profile(silver_tickets(spark, base_dir))


def zone_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of school-zone and work-zone tickets per month."""
    return trends.zone_mix_by_month(silver_tickets(spark, base_dir))


def monthly_fee_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and fees charged per month, null month included."""
    return trends.monthly_fee_revenue(silver_tickets(spark, base_dir))


# Silver checks


def fee_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fee and ticket count of each combination of zone flags in the data."""
    return silver.fee_schedule(silver_tickets(spark, base_dir))


def ticket_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ticket years present after cleaning."""
    return silver.ticket_years(silver_tickets(spark, base_dir))


def officer_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """People recognised as police officers after cleaning."""
    return silver.officer_roster(silver_people(spark, base_dir))


def silver_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows dropped by silver cleaning, per table and missing-key combination."""
    return silver.silver_rejects(
        tables.read_people(spark, base_dir), tables.read_automobiles(spark, base_dir), tables.read_tickets(spark, base_dir)
    )


def profession_normalization_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw profession spelling, its normalised form and officer flag."""
    return silver.profession_normalization_audit(tables.read_people(spark, base_dir))


# Data quality and owner views


def duplicate_people_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """People ids with more than one raw row, exact repeats versus conflicting records."""
    return quality.duplicate_people_ids(tables.read_people(spark, base_dir))


def duplicate_ticket_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket records delivered more than once, within or across files."""
    return quality.duplicate_ticket_rows(tables.read_tickets(spark, base_dir))


def repeat_offender_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates with at least five tickets, their fees and first and last ticket."""
    return quality.repeat_offender_plates(silver_tickets(spark, base_dir))


def unmatched_ticket_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket plates matching no vehicle, and whether trimming would match them."""
    return quality.unmatched_ticket_plates(silver_tickets(spark, base_dir), silver_automobiles(spark, base_dir))


def shared_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates registered to more than one owner."""
    return quality.shared_plates(silver_automobiles(spark, base_dir))


def non_officer_issuers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer ids that are not recognised officers, and why."""
    return quality.non_officer_issuers(silver_tickets(spark, base_dir), silver_people(spark, base_dir))


def late_ticket_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticket month, tickets whose file landed more than 30 days later."""
    return quality.late_ticket_report(
        silver_tickets(spark, base_dir), tables.read_batch_files(spark, base_dir), session_time_zone(spark)
    )


def owner_ticket_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owner: tickets, fees, distinct plates and first and last ticket."""
    return gold.owner_ticket_summary(*_owner_inputs(spark, base_dir))


def tickets_by_owner_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and fees by the owner's age band on the ticket date."""
    return owners.tickets_by_owner_age(*_owner_inputs(spark, base_dir))


def vehicle_year_ticket_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per registered vehicle by model year."""
    return owners.vehicle_year_ticket_rates(silver_tickets(spark, base_dir), silver_automobiles(spark, base_dir))


# Landing files and bronze loads


def select_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entity, the listed batch files its loader reads (top level, case-sensitive, no hidden files)."""
    return landing.select_batch_files(tables.read_batch_files(spark, base_dir))


def file_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed batch files per entity with bytes and first and last arrival."""
    return landing.file_census(tables.read_batch_files(spark, base_dir))


def archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each delivered zip archive contained, per entity."""
    return landing.archive_members(tables.read_batch_files(spark, base_dir))


def validate_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every landing file before loading."""
    return validate.validate_landing_files(tables.read_landing_files(spark, base_dir))


def data_key(base_dir: str) -> str:
    """Short stable key of a data folder, so jobs over different folders never share tables."""
    place = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    return hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]


def _store(spark: SparkSession, job: str, base_dir: str) -> LakeStore:
    return LakeStore(spark, work_root(spark, job, data_key(base_dir)))


def ingest_bronze_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed people CSV batches into the bronze people table and read it back."""
    store = _store(spark, "ingest_bronze_people", base_dir)
    pipeline.load_bronze(store, tables.read_landing_files(spark, base_dir), entities=("people",))
    return store.read(pipeline.BRONZE, "people")


def ingest_bronze_automobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed vehicle XML batches into the bronze automobiles table and read it back."""
    store = _store(spark, "ingest_bronze_automobiles", base_dir)
    pipeline.load_bronze(store, tables.read_landing_files(spark, base_dir), entities=("automobiles",))
    return store.read(pipeline.BRONZE, "automobiles")


def ingest_bronze_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed ticket JSON envelopes into the bronze ticket table and read it back."""
    store = _store(spark, "ingest_bronze_tickets", base_dir)
    pipeline.load_bronze(store, tables.read_landing_files(spark, base_dir), entities=("speeding_tickets",))
    return store.read(pipeline.BRONZE, "speeding_tickets")


def refresh_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the three bronze tables from the landing files; one report row per entity."""
    return pipeline.load_bronze(_store(spark, "refresh_bronze", base_dir), tables.read_landing_files(spark, base_dir))


def _raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {e: tables.read_bronze(spark, base_dir, e) for e in pipeline.ENTITIES}


def refresh_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the three silver tables from the raw tables; report rows in, out and officers."""
    return pipeline.refresh_silver(_store(spark, "refresh_silver", base_dir), _raw_tables(spark, base_dir))


def refresh_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild silver from the raw tables, then the three gold tables from stored silver."""
    store = _store(spark, "refresh_gold", base_dir)
    pipeline.refresh_silver(store, _raw_tables(spark, base_dir))
    return pipeline.refresh_gold(store)


def refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tables plus newly landed batches through bronze, silver, gold and answers; the spender report."""
    store = _store(spark, "refresh_all", base_dir)
    return pipeline.refresh_all(store, tables.read_landing_files(spark, base_dir), _raw_tables(spark, base_dir))


def load_folder(spark: SparkSession, base_dir: str, lake: str | None = None) -> DataFrame:
    """Batch files of a folder, loose and zipped, through all layers to the answers; ``lake`` is where the tables go."""
    store = LakeStore(spark, lake) if lake else _store(spark, "load_folder", base_dir)
    return pipeline.load_folder(store, base_dir)


def incremental_gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold tables brought up to date with newly landed files from stored totals; every gold row that has changed since."""
    store = _store(spark, "incremental_gold_refresh", base_dir)
    if not store.versions():
        totals.start(store, *_raw_tables(spark, base_dir).values())
    totals.add_files(store, tables.read_landing_files(spark, base_dir))
    return totals.gold_changes(store, store.versions()[0], store.versions()[-1])


def rollback_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load newly landed batches, undo the load, and show what each of the three versions changed in every table."""
    store = _store(spark, "rollback_load", base_dir)
    raw, landed = _raw_tables(spark, base_dir), tables.read_landing_files(spark, base_dir)
    pipeline.rebuild(store, landed.limit(0), raw)
    first = store.versions()[-1]
    pipeline.rebuild(store, landed, raw)
    second = store.versions()[-1]
    return pipeline.version_history(store, [first, second, store.restore(first)])


def layer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every layer's tables and the officers found."""
    raw = _raw_tables(spark, base_dir)
    return pipeline.layer_audit(raw["people"], raw["automobiles"], raw["speeding_tickets"])


def overwrite_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly gold table written twice to one place and read back."""
    return pipeline.overwrite_roundtrip(_store(spark, "overwrite_roundtrip", base_dir), monthly_ticket_counts(spark, base_dir))


def incremental_ticket_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded ticket table after appending newly landed ticket files exactly once."""
    store = _store(spark, "incremental_ticket_ingest", base_dir)
    base = tables.read_tickets(spark, base_dir)
    landed = tables.read_landing_files(spark, base_dir)
    incremental.append_new_ticket_files(store, base, landed)
    return incremental.ticket_table(store, base)


def upsert_silver_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current people merged with newly landed people batches, latest record per id, cleaned."""
    store = _store(spark, "upsert_silver_people", base_dir)
    batch_files = tables.read_batch_files(spark, base_dir)
    if store.try_read(*incremental.PEOPLE_TABLE) is None:
        incremental.seed_people(store, incremental.with_arrival(tables.read_people(spark, base_dir), batch_files))
    landed = incremental.landed_people(tables.read_landing_files(spark, base_dir))
    incremental.upsert_people(store, incremental.with_arrival(landed, batch_files))
    return incremental.silver_people_latest(store)


def scan_inferred_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types inferred from all landed people CSV and ticket JSON values, per entity and column."""
    landed = tables.read_landing_files(spark, base_dir)
    people = incremental.landed_people(landed)
    tickets = tickets_json.ticket_rows(tickets_json.parse_ticket_files(landing.select_landing(landed, "speeding_tickets")))
    parts = [
        inference.infer_types(people, list(tables.PEOPLE_COLUMNS)).select(F.lit("people").alias("entity"), "*"),
        inference.infer_types(tickets, list(tables.TICKET_COLUMNS)).select(
            F.lit("speeding_tickets").alias("entity"), "*"
        ),
    ]
    return parts[0].unionByName(parts[1])


# Silver tables written to storage


def _clean_and_store(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    store = _store(spark, f"clean_silver_{entity}", base_dir)
    report = pipeline.clean_entity(store, entity, tables.read_bronze(spark, base_dir, entity))
    log.info("silver %s: %s", entity, report)
    return store.read(pipeline.SILVER, entity)


def clean_silver_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver people written to storage (rows and officers reported) and read back."""
    return _clean_and_store(spark, base_dir, "people")


def clean_silver_automobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver automobiles written to storage and read back."""
    return _clean_and_store(spark, base_dir, "automobiles")


def clean_silver_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver tickets written to storage (rows and ticket years reported) and read back."""
    return _clean_and_store(spark, base_dir, "speeding_tickets")


# Estimates, samples and graphs


def approx_distinct_plates_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ticketed plates per month (HyperLogLog)."""
    return sketches.approx_distinct_plates_by_month(silver_tickets(spark, base_dir))


def approx_heavy_hitter_officers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer ids with at least one percent of all tickets, from Misra-Gries summaries."""
    work_root(spark)
    return sketches.heavy_hitters(silver_tickets(spark, base_dir), "officer_id", support=0.01)


def approx_tickets_per_plate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of tickets per plate, with the exact maximum."""
    return sketches.tickets_per_plate_quantiles(silver_tickets(spark, base_dir))


def audit_sample_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible one-percent sample of dated silver tickets for manual audit."""
    drawn = sketches.sampled_rows(tables.read_tickets(spark, base_dir))
    return silver.clean_tickets(drawn).where("ticket_month_str is not null")


def owner_plate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners grouped into households or fleets through shared plates."""
    return graph.owner_plate_components(silver_automobiles(spark, base_dir))


def person_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """People records resolved to identities by id, or name and birth date."""
    return graph.person_identity_clusters(silver_people(spark, base_dir))


# Views by the arrival time of batch files


def people_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each person's record with its period of validity."""
    return dated.people_history(silver_people(spark, base_dir), tables.read_batch_files(spark, base_dir))


def ticket_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticket billed once, to the owner registered at the time."""
    return dated.ticket_bills(
        tables.read_tickets(spark, base_dir),
        silver_automobiles(spark, base_dir),
        tables.read_batch_files(spark, base_dir),
        session_time_zone(spark),
    )


def late_file_watermark_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets that each watermark delay would drop, to choose the delay of the ticket streams."""
    return dated.watermark_loss(
        silver_tickets(spark, base_dir), tables.read_batch_files(spark, base_dir), session_time_zone(spark)
    )


def load_zipped_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zipped deliveries unpacked and loaded into the bronze tables; one report row per archive member."""
    archives = tables.read_table(spark, base_dir, "archives").select("archive", "content")
    return pipeline.load_archives(_store(spark, "load_zipped_batches", base_dir), archives)


# Further enforcement views


def owner_repeat_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each offence of a plate to its next one, to see how fast drivers re-offend."""
    return owners.repeat_intervals(silver_tickets(spark, base_dir))


def officer_zone_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per officer: how many of their tickets were in school or work zones."""
    return gold.officer_zone_mix(silver_tickets(spark, base_dir), silver_people(spark, base_dir))


def active_officers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: officers who issued tickets and the tickets per active officer."""
    return gold.active_officers_by_month(silver_tickets(spark, base_dir), silver_people(spark, base_dir))


def owner_fee_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How owners spread over bands of total fees charged (100-dollar bands)."""
    return gold.owner_fee_histogram(gold.owner_fees(*_owner_inputs(spark, base_dir)))
