"""Registry of named reports computed from the lake's tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from wardlake.audit import history, loads, sampling
from wardlake.identity import matching
from wardlake.indicators import (
    admissions,
    beds,
    outcomes,
    patients,
    readmissions,
    returns,
    rollups,
)
from wardlake.operators.stays import build_unmasked_stays
from wardlake.privacy import anonymity, leaks
from wardlake.quality import codes, duplicates, open_stays, profile, senders
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to a report. Tables are read lazily, on access."""

    lake: Lake
    scratch: Scratch
    as_of: datetime

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read()

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()

    @property
    def hospitals(self) -> DataFrame:
        return self.lake.table("lists", "hospitals").read()

    @property
    def code_list(self) -> DataFrame:
        return self.lake.table("lists", "diagnosis_codes").read()


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Admissions and beds
    "daily_trends": lambda ctx: admissions.admission_trends(ctx.silver, "day"),
    "weekly_trends": lambda ctx: admissions.admission_trends(ctx.silver, "week"),
    "calendar_trends": lambda ctx: admissions.calendar_trends(ctx.silver),
    "spikes": lambda ctx: admissions.spikes(ctx.silver),
    "census": lambda ctx: beds.census(
        ctx.silver, ctx.today - timedelta(days=365), ctx.today
    ),
    "stay_percentiles": lambda ctx: beds.compute_exact_stay_percentiles(ctx.silver),
    "network": lambda ctx: rollups.compute_network_rollup(ctx.silver, ctx.hospitals),
    # Readmissions and outcomes
    "return_rates": lambda ctx: returns.return_rates(ctx.silver),
    "unplanned_returns": lambda ctx: returns.compute_unplanned_readmission_rates(
        ctx.silver
    ),
    "return_flows": lambda ctx: returns.return_flows(ctx.silver),
    "return_curve": lambda ctx: returns.compute_survival_curve(ctx.silver, ctx.today),
    "flag_agreement": lambda ctx: returns.flag_agreement(ctx.silver),
    "highest_rates": lambda ctx: readmissions.highest_rates(
        readmissions.readmission_rates(ctx.silver)
    ),
    "rolling_year": lambda ctx: readmissions.rolling_year(ctx.silver),
    "case_mix": lambda ctx: readmissions.compute_case_mix_adjustment(ctx.silver),
    "outliers": lambda ctx: readmissions.compute_control_limits(ctx.silver),
    "doctors": lambda ctx: readmissions.compare_doctors_to_peers(ctx.silver),
    "recovery": lambda ctx: outcomes.compute_category_recovery(ctx.silver),
    "commonest_diagnoses": lambda ctx: outcomes.commonest_diagnoses(ctx.silver),
    "demographics": lambda ctx: outcomes.compute_demographic_outcomes(
        build_unmasked_stays(ctx.bronze)
    ),
    # Patients
    "patients": lambda ctx: patients.summarize_patients(ctx.silver),
    "episodes": lambda ctx: patients.build_care_episodes(ctx.silver),
    "contact_clusters": lambda ctx: matching.contact_clusters(ctx.bronze, ctx.scratch),
    "near_matches": lambda ctx: matching.near_matches(ctx.bronze, ctx.scratch),
    # Data quality
    "profile": lambda ctx: profile.profile(ctx.bronze),
    "placeholders": lambda ctx: profile.find_frequent_values(ctx.bronze),
    "conflicts": lambda ctx: duplicates.count_column_conflicts(ctx.bronze),
    "shared_stays": lambda ctx: duplicates.shared_stays(ctx.bronze),
    "overlaps": lambda ctx: duplicates.overlaps(ctx.silver, ctx.scratch),
    "open_stays": lambda ctx: open_stays.find_missing_discharges(ctx.silver, ctx.today),
    "feed_agreement": lambda ctx: senders.compare_feeds(ctx.bronze),
    "drift": lambda ctx: senders.compute_value_drift(ctx.bronze, ctx.scratch),
    "spellings": lambda ctx: senders.find_spelling_variants(ctx.silver, ctx.scratch),
    "list_check": lambda ctx: codes.check_reference_data(
        ctx.silver, ctx.hospitals, ctx.code_list, ctx.scratch
    ),
    "standard_diagnoses": lambda ctx: codes.standard_diagnoses(
        ctx.silver, ctx.code_list, ctx.scratch
    ),
    # Audit and privacy
    "reconciliation": lambda ctx: loads.reconcile_files(ctx.bronze),
    "lateness": lambda ctx: loads.lateness(ctx.bronze),
    "past_silver": lambda ctx: history.get_stays_as_of(ctx.bronze, ctx.as_of),
    "versions": lambda ctx: history.versions(ctx.bronze),
    "restatements": lambda ctx: history.restatements(ctx.bronze),
    "review_sample": lambda ctx: sampling.draw_stratified_sample(
        ctx.silver, draw_name=ctx.today.isoformat()
    ),
    "disclosure_risk": lambda ctx: anonymity.disclosure_risk(ctx.silver),
    "anonymous_stays": lambda ctx: anonymity.k_anonymize(
        ctx.silver, ctx.hospitals, ctx.scratch
    ),
    "leaks": lambda ctx: leaks.scan_for_leaks(
        build_unmasked_stays(ctx.bronze), ctx.lake.table("privacy", "exposed_stays")
    ),
}


def publish_report(lake: Lake, name: str, as_of: datetime) -> int:
    """Overwrite the table ``reports.<name>`` and return its row count."""
    with Scratch(lake.spark) as scratch:
        return lake.table("reports", name).overwrite(
            REPORTS[name](ReportInputs(lake, scratch, as_of))
        )
