"""Identity resolution queries over a directory of datasets. All returned ids are pseudonymized."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.identity import linkage, matching, merges
from wardlake.models.store import ModelStore
from wardlake.sources.datasets import read_bronze, read_dataset, read_stays
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch


def patient_merge_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of merge notices into one surviving id for each retired id."""
    survivors = Lake.temporary(spark).table("identity", "survivors")
    merges.write_survivors(read_dataset(spark, data_dir, "patient_merges"), survivors)
    return survivors.read()


def readmission_30d_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 30-day readmissions before and after merging ids to show the effect of duplicate registrations."""
    return merges.compare_readmissions_after_merge(
        read_stays(spark, data_dir), patient_merge_resolution(spark, data_dir)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids by shared birth date plus email or phone."""
    return matching.contact_clusters(read_bronze(spark, data_dir), Scratch(spark))


def patient_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id pairs that are likely the same person with a misspelt surname."""
    return matching.near_matches(read_bronze(spark, data_dir), Scratch(spark))


def learned_patient_linkage(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Learn field match weights from merge notices and use them to assign a person id to each patient id."""
    store = ModelStore(Lake.temporary(spark))
    survivors = patient_merge_resolution(spark, data_dir)
    return linkage.link_patients(
        read_bronze(spark, data_dir), survivors, store, Scratch(spark), threshold
    )
