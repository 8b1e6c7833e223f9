"""Deterministic, rule-based matching of patient ids. See ``linkage`` for matching learned from the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    xxhash64,
)

from wardlake.functions.dates import nullify_placeholder_birth_date
from wardlake.functions.masking import pseudonym
from wardlake.functions.text import lower_trim
from wardlake.identity.details import (
    normalize_email,
    normalize_phone,
    filter_identified_records,
)
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import with_group_aggregates
from wardlake.operators.ranking import latest_per_key
from wardlake.operators.similarity import find_similar_spellings
from wardlake.operators.stays import recency
from wardlake.storage.scratch import Scratch

# Fields on which near matches must agree exactly.
_BLOCKING_KEY = ("born", "first_name")

# Up to this block size, comparing all pairs is cheaper than shuffling surname variants.
_MAX_SMALL_BLOCK_IDS = 500

# Ids with identical fields are split into buckets of about this size before pairs are generated.
_IDS_PER_BUCKET = 100


def contact_clusters(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster ids linked, directly or transitively, by a shared birth date plus email or phone.

    Each id is linked to the smallest id in its group, which gives the same connected components as
    linking every pair. Intermediate PII is deleted as soon as the ids are linked.
    """
    identified = filter_identified_records(records).withColumnRenamed(
        "patient_id", "node"
    )
    raw_contacts = identified.select(
        "node",
        nullify_placeholder_birth_date().alias("born"),
        "email",
        "contact_number",
    )
    contact = explode(array_compact(array(normalize_email(), normalize_phone()))).alias(
        "contact"
    )
    node_bounds = F.min("node").alias("hub"), F.max("node").alias("last")
    with Scratch(records.sparkSession) as pii_scratch:
        contacts = pii_scratch.save(
            raw_contacts.filter(col("born").isNotNull())
            .distinct()
            .select("node", "born", contact)
        )
        grouped = with_group_aggregates(
            contacts, ["born", "contact"], *node_bounds, spread_by="node"
        )
        links = grouped.filter(col("hub") != col("last")).select("node", "hub")
        components = connected_components(
            identified.select("node").distinct(), links, scratch, shown_as=pseudonym
        )
    return components.toDF("patient_id", "cluster_id", "cluster_size")


def near_matches(
    records: DataFrame, scratch: Scratch, max_distance: int = 2
) -> DataFrame:
    """Find id pairs whose latest records have the same birth date and first name, and similar surnames.

    Small blocks use a direct self-join, while large blocks are partitioned by surname variant.
    Both strategies find every pair. Intermediate names and birth dates are deleted as soon as the
    pairs are saved.
    """
    with Scratch(records.sparkSession) as pii_scratch:
        return scratch.save(_find_near_matches(records, pii_scratch, max_distance))


def _find_near_matches(
    records: DataFrame, scratch: Scratch, max_distance: int
) -> DataFrame:
    patients = scratch.save(
        latest_per_key(
            filter_identified_records(records), ["patient_id"], recency(records)
        )
        .select(
            "patient_id",
            nullify_placeholder_birth_date().alias("born"),
            lower_trim("first_name").alias("first_name"),
            lower_trim("last_name").alias("surname"),
        )
        .filter(
            col("born").isNotNull() & (col("first_name") != "") & (col("surname") != "")
        )
    )
    hashed = patients.withColumn("block", xxhash64(*_BLOCKING_KEY))
    large_block_keys = scratch.save(
        hashed.groupBy("block").count().filter(col("count") > _MAX_SMALL_BLOCK_IDS)
    )
    small_blocks, large_blocks = (
        hashed.join(large_block_keys, "block", how).drop("block")
        for how in ("anti", "semi")
    )
    return _find_pairs_in_small_blocks(small_blocks, max_distance).union(
        _find_pairs_in_large_blocks(large_blocks, scratch, max_distance)
    )


def _find_pairs_in_small_blocks(patients: DataFrame, max_distance: int) -> DataFrame:
    right = patients.withColumnsRenamed({"patient_id": "partner", "surname": "other"})
    distance = levenshtein("surname", "other", max_distance)
    ids = (pseudonym(), pseudonym("partner"))
    return (
        patients.join(right.hint("merge"), list(_BLOCKING_KEY))
        .filter((col("patient_id") < col("partner")) & (distance >= 0))
        .select(
            least(*ids).alias("patient_a"),
            greatest(*ids).alias("patient_b"),
            distance.alias("distance"),
        )
    )


def _find_pairs_in_large_blocks(
    patients: DataFrame, scratch: Scratch, max_distance: int
) -> DataFrame:
    # A block with a single surname needs no spelling variants.
    has_multiple_surnames = (F.min("surname") != F.max("surname")).alias("varies")
    flagged = with_group_aggregates(
        patients, _BLOCKING_KEY, has_multiple_surnames, spread_by="patient_id"
    )
    candidates = scratch.save(
        flagged.select(pseudonym().alias("one"), *_BLOCKING_KEY, "surname", "varies")
    )
    exact_pairs = candidates.select(
        *_BLOCKING_KEY,
        "surname",
        col("surname").alias("other"),
        lit(0).alias("distance")
    )
    fuzzy_pairs = find_similar_spellings(
        candidates.filter("varies"), _BLOCKING_KEY, "surname", max_distance, scratch
    )
    return _expand_to_id_pairs(
        candidates.drop("varies"),
        scratch.save(fuzzy_pairs.union(exact_pairs.distinct())),
        scratch,
    )


def _expand_to_id_pairs(
    candidates: DataFrame, surname_pairs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Expand surname pairs into id pairs, salting frequent surnames to avoid skew."""
    surname_keys = [*_BLOCKING_KEY, "surname"]
    salted_keys = [*surname_keys, "share"]
    with_bucket_counts = with_group_aggregates(
        candidates,
        surname_keys,
        ceil(count("*") / _IDS_PER_BUCKET).alias("shares"),
        spread_by="one",
    )
    salted = with_bucket_counts.select(
        "one", *surname_keys, pmod(F.hash("one"), col("shares")).alias("share")
    )
    # Set the partition count explicitly, because Spark would otherwise base it on the join's small input.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = scratch.save(salted).repartition(num_partitions, *salted_keys)
    right = candidates.withColumnsRenamed({"one": "partner", "surname": "other"})
    replicated_right = (
        left.select(salted_keys)
        .distinct()
        .join(surname_pairs, surname_keys)
        .join(right, [*_BLOCKING_KEY, "other"])
    )
    return (
        left.join(
            replicated_right.repartition(num_partitions, *salted_keys), salted_keys
        )
        .filter((col("distance") > 0) | (col("one") < col("partner")))
        .select(least("one", "partner"), greatest("one", "partner"), "distance")
        .toDF("patient_a", "patient_b", "distance")
    )
