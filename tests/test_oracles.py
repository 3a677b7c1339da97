"""Every query that SQL can state is checked against its DuckDB reference SQL.

The checks run over the sf0.01 tables and over the odd tables (nulls,
repeated rows and keys), comparing the results as multisets of rows.
"""

from __future__ import annotations

import pytest

from citelake import jobs
from citelake.operators import dated, gold, owners, quality, ranking, silver, trends
from citelake.sources import landing
from compare import assert_same_rows

CASES = {
    "clean_silver_people": (jobs.silver_people, silver.CLEAN_SILVER_PEOPLE_SQL),
    "clean_silver_automobiles": (jobs.silver_automobiles, silver.CLEAN_SILVER_AUTOMOBILES_SQL),
    "clean_silver_tickets": (jobs.silver_tickets, silver.CLEAN_SILVER_TICKETS_SQL),
    "officer_roster": (jobs.officer_roster, silver.OFFICER_ROSTER_SQL),
    "ticket_years": (jobs.ticket_years, silver.TICKET_YEARS_SQL),
    "fee_schedule": (jobs.fee_schedule, silver.FEE_SCHEDULE_SQL),
    "silver_rejects": (jobs.silver_rejects, silver.SILVER_REJECTS_SQL),
    "profession_normalization_audit": (jobs.profession_normalization_audit, silver.PROFESSION_NORMALIZATION_AUDIT_SQL),
    "officer_ticket_counts": (jobs.officer_ticket_counts, gold.OFFICER_TICKET_COUNTS_SQL),
    "officer_monthly_counts": (jobs.officer_monthly_counts, gold.OFFICER_MONTHLY_COUNTS_SQL),
    "monthly_ticket_counts": (jobs.monthly_ticket_counts, gold.MONTHLY_TICKET_COUNTS_SQL),
    "ticket_owners": (jobs.ticket_owners, gold.TICKET_OWNERS_SQL),
    "owner_ticket_summary": (jobs.owner_ticket_summary, gold.OWNER_TICKET_SUMMARY_SQL),
    "top_spenders": (jobs.top_spenders, ranking.TOP_SPENDERS_SQL),
    "top_spenders_trimmed_plates": (jobs.top_spenders_trimmed_plates, ranking.TOP_SPENDERS_TRIMMED_PLATES_SQL),
    "top_spenders_by_year": (jobs.top_spenders_by_year, ranking.TOP_SPENDERS_BY_YEAR_SQL),
    "top_officer": (jobs.top_officer, ranking.TOP_OFFICER_SQL),
    "top_officers": (jobs.top_officers, ranking.TOP_OFFICERS_SQL),
    "officer_leaderboard": (jobs.officer_leaderboard, ranking.OFFICER_LEADERBOARD_SQL),
    "top_months": (jobs.top_months, ranking.TOP_MONTHS_SQL),
    "months_ranked": (jobs.months_ranked, ranking.MONTHS_RANKED_SQL),
    "yearly_totals": (jobs.yearly_totals, trends.YEARLY_TOTALS_SQL),
    "peak_month_by_year": (jobs.peak_month_by_year, trends.PEAK_MONTH_BY_YEAR_SQL),
    "year_over_year": (jobs.year_over_year, trends.YEAR_OVER_YEAR_SQL),
    "month_over_month_change": (jobs.month_over_month_change, trends.MONTH_OVER_MONTH_CHANGE_SQL),
    "monthly_counts_calendar": (jobs.monthly_counts_calendar, trends.MONTHLY_COUNTS_CALENDAR_SQL),
    "rolling_three_month_counts": (jobs.rolling_three_month_counts, trends.ROLLING_THREE_MONTH_COUNTS_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, trends.WEEKDAY_HOUR_PROFILE_SQL),
    "zone_mix_by_month": (jobs.zone_mix_by_month, trends.ZONE_MIX_BY_MONTH_SQL),
    "monthly_fee_revenue": (jobs.monthly_fee_revenue, trends.MONTHLY_FEE_REVENUE_SQL),
    "seasonal_index": (jobs.seasonal_index, trends.SEASONAL_INDEX_SQL),
    "monthly_anomalies": (jobs.monthly_anomalies, trends.MONTHLY_ANOMALIES_SQL),
    "duplicate_people_ids": (jobs.duplicate_people_ids, quality.DUPLICATE_PEOPLE_IDS_SQL),
    "duplicate_ticket_rows": (jobs.duplicate_ticket_rows, quality.DUPLICATE_TICKET_ROWS_SQL),
    "repeat_offender_plates": (jobs.repeat_offender_plates, quality.REPEAT_OFFENDER_PLATES_SQL),
    "unmatched_ticket_plates": (jobs.unmatched_ticket_plates, quality.UNMATCHED_TICKET_PLATES_SQL),
    "shared_plates": (jobs.shared_plates, quality.SHARED_PLATES_SQL),
    "non_officer_issuers": (jobs.non_officer_issuers, quality.NON_OFFICER_ISSUERS_SQL),
    "late_ticket_report": (jobs.late_ticket_report, quality.LATE_TICKET_REPORT_SQL),
    "vehicle_year_ticket_rates": (jobs.vehicle_year_ticket_rates, owners.VEHICLE_YEAR_TICKET_RATES_SQL),
    "tickets_by_owner_age": (jobs.tickets_by_owner_age, owners.TICKETS_BY_OWNER_AGE_SQL),
    "owner_repeat_intervals": (jobs.owner_repeat_intervals, owners.OWNER_REPEAT_INTERVALS_SQL),
    "select_batch_files": (jobs.select_batch_files, landing.SELECT_BATCH_FILES_SQL),
    "file_census": (jobs.file_census, landing.FILE_CENSUS_SQL),
    "archive_members": (jobs.archive_members, landing.ARCHIVE_MEMBERS_SQL),
    "people_history": (jobs.people_history, dated.PEOPLE_HISTORY_SQL),
    "late_file_watermark_loss": (jobs.late_file_watermark_loss, dated.WATERMARK_LOSS_SQL),
    "officer_zone_mix": (jobs.officer_zone_mix, gold.OFFICER_ZONE_MIX_SQL),
    "active_officers_by_month": (jobs.active_officers_by_month, gold.ACTIVE_OFFICERS_BY_MONTH_SQL),
    "owner_fee_histogram": (jobs.owner_fee_histogram, gold.OWNER_FEE_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
