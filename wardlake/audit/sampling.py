"""Stratified sampling of stays for manual chart review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, sha2

from wardlake.operators.joins import join_null_safe
from wardlake.operators.ranking import top_n_per_key
from wardlake.operators.stays import is_flagged_readmission
from wardlake.schema import STAY_KEY

STRATUM_COLUMNS = ("hospital_id", "flagged")


def draw_stratified_sample(
    stays: DataFrame, draw_name: str, per_stratum: int = 10
) -> DataFrame:
    """Sample flagged and unflagged stays from each hospital, and include each stratum's size.

    Stays are ranked by a hash of their key and ``draw_name``, and the lowest hashes are selected.
    The sample is therefore reproducible, and a different name gives an independent sample.
    """
    sample_hash = sha2(
        concat_ws(
            "|", lit(draw_name), "patient_id", col("admission_date").cast("string")
        ),
        256,
    )
    candidates = stays.select(
        "hospital_id",
        is_flagged_readmission().alias("flagged"),
        *STAY_KEY,
        sample_hash.alias("ticket")
    )
    sample = top_n_per_key(
        candidates, STRATUM_COLUMNS, ["ticket"], per_stratum, "draw_no"
    )
    stratum_sizes = candidates.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_stays")
    )
    return join_null_safe(sample, stratum_sizes, STRATUM_COLUMNS).select(
        *STRATUM_COLUMNS, "draw_no", *STAY_KEY, "stratum_stays"
    )
