"""Detect stays with a missing discharge, which inflate the census and hide subsequent readmissions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lead, lit, when

from wardlake.functions.masking import pseudonym
from wardlake.operators.stays import patient_timeline_window
from wardlake.schema import HOSPITAL_DEPARTMENT, PLACEHOLDER_ID, STAY_KEY


def find_missing_discharges(
    stays_df: DataFrame, as_of_date: date, max_open_days: int = 90
) -> DataFrame:
    """Return open silver stays that need a discharge date from the hospital, with a reason code.

    The reason is ``admitted_again`` if the patient has a later admission, or ``overdue`` if the stay
    exceeds ``max_open_days``. Later admissions under the placeholder ID are ignored, as patients share it.
    """
    is_known_patient = col("patient_id") != pseudonym(lit(PLACEHOLDER_ID))
    next_admission = when(
        is_known_patient, lead("admission_date").over(patient_timeline_window())
    )
    days_open = datediff(lit(as_of_date), "admission_date")
    reason = when(col("next_admission").isNotNull(), "admitted_again").when(
        days_open > max_open_days, "overdue"
    )
    return (
        stays_df.filter(col("admission_date") <= as_of_date)
        .withColumn("next_admission", next_admission)
        .filter(col("discharge_date").isNull() & reason.isNotNull())
        .select(
            *STAY_KEY,
            *HOSPITAL_DEPARTMENT,
            days_open.alias("days_open"),
            "next_admission",
            reason.alias("reason")
        )
    )
