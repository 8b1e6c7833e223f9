"""Probabilistic record linkage of patient ids across hospitals, trained on merge notices.

Ids that share a blocking key, such as phone and first name, are compared with the block's smallest id
(the hub). Ids that do not match the hub are compared with all the others. This yields the same clusters
as comparing every pair, since two ids that match the hub are already connected. Only non-matching ids
cause quadratic growth. Each pair is scored in the task that generates it, so only links are shuffled or saved.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    left,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    soundex,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.dates import nullify_placeholder_birth_date
from wardlake.functions.masking import pseudonym
from wardlake.functions.text import null_if_empty, plain_letters
from wardlake.identity.details import (
    normalize_email,
    normalize_phone,
    filter_identified_records,
)
from wardlake.identity.match_model import MATCH_FIELDS, MatchModel, holders
from wardlake.models.store import ModelStore, ModelScore
from wardlake.operators.graph import connected_components
from wardlake.operators.joins import (
    apply_bloom_filter,
    salted_left_join,
    with_group_aggregates,
)
from wardlake.operators.literals import create_single_row_df
from wardlake.operators.similarity import deletion_variants
from wardlake.session import defaults
from wardlake.storage.scratch import Scratch

_RAW_IDENTITY_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "contact_number",
    "email",
)

# Ids are compared if they share one of these keys, or share birth date and first name and have similar surnames.
_BLOCKING_KEYS = (
    *(
        ("email", "first_name"),
        ("email", "birth_date"),
        ("phone", "first_name"),
        ("phone", "birth_date"),
    ),
    *(("birth_date", "surname"), ("birth_date", "first_name")),
)
_SURNAME_LETTERS = 24

# Blocks are split into buckets of about this many ids. No task needs more than two buckets at once.
_IDS_PER_BUCKET = 500

# The JVM does not JIT-compile methods above this size, which codegen for scoring inside a join would exceed.
_SCORING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# The exact-match rule that registration desks commonly apply manually, used as the model's baseline.
BASELINE_FIELDS = ("first_name", "surname", "birth_date")


def build_id_profiles(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Build one profile per pseudonym, with each field's latest non-null value and the number of ids sharing it."""
    normalized_fields = {
        "first_name": null_if_empty(plain_letters("first_name")),
        "surname": null_if_empty(plain_letters("last_name")),
        "birth_date": nullify_placeholder_birth_date().cast("string"),
        "phone": normalize_phone(),
        "email": normalize_email(),
    }
    ingested_at = col("ingestion_timestamp")

    def latest_non_null(name: str) -> Column:
        return F.max(when(col(name).isNotNull(), struct(ingested_at, name)))[
            name
        ].alias(name)

    # Most records repeat their patient's identity fields, so deduplicate before normalizing.
    last_ingested_at = F.max(ingested_at).alias("ingestion_timestamp")
    deduplicated = (
        filter_identified_records(records)
        .groupBy("patient_id", *_RAW_IDENTITY_COLUMNS)
        .agg(last_ingested_at)
    )
    per_id = scratch.save(
        deduplicated.withColumns(normalized_fields)
        .groupBy("patient_id")
        .agg(*map(latest_non_null, MATCH_FIELDS))
    )

    unpivoted = per_id.select(
        "patient_id", posexplode(array(*MATCH_FIELDS)).alias("detail", "value")
    ).dropna()
    frequencies = with_group_aggregates(
        unpivoted, ["detail", "value"], count("*").alias("ids"), spread_by="patient_id"
    )
    field_index = col("detail")
    id_count = col("ids")
    count_exprs = (
        F.max(when(field_index == i, id_count)).alias(holders(name))
        for i, name in enumerate(MATCH_FIELDS)
    )
    profiles = per_id.join(
        frequencies.groupBy("patient_id").agg(*count_exprs), "patient_id", "left"
    )
    return scratch.save(profiles.withColumn("patient_id", pseudonym()))


def with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join id pairs to their profiles as ``one`` and ``other``, dropping self-pairs and pairs missing a profile."""
    id_pairs = pairs.toDF("patient_id", "matched_id").filter(
        col("patient_id") != col("matched_id")
    )
    paired_ids = id_pairs.select(explode(array(*id_pairs.columns)).alias("patient_id"))
    profile_lookup = apply_bloom_filter(profiles, paired_ids).select(
        "patient_id", struct("*")
    )
    with_left = id_pairs.join(profile_lookup.toDF("patient_id", "one"), "patient_id")
    joined = salted_left_join(
        with_left,
        profile_lookup.toDF("matched_id", "other"),
        "matched_id",
        spread_by=["patient_id"],
    )
    return joined.filter(col("other").isNotNull())


def find_likely_links(
    profiles: DataFrame, model: MatchModel, scratch: Scratch, threshold: float = 0.5
) -> DataFrame:
    """Return ``patient_id``, ``matched_id`` and ``match_probability`` for candidate pairs that meet the threshold."""

    def key_if_shared(fields: tuple[str, ...], *extra_cols: Column) -> Column:
        return when(
            least(*(zeroifnull(holders(name)) for name in fields)) > 1,
            xxhash64(*fields, *extra_cols),
        )

    def find_links_by_keys(keys: Column, candidates: DataFrame) -> DataFrame:
        members = candidates.select(
            struct(*profiles.columns).alias("profile"), explode(keys).alias("key")
        )
        links = _find_links_in_blocks(
            members.filter(col("key").isNotNull()), model, threshold, scratch
        )
        with defaults(profiles.sparkSession, _SCORING_SETTINGS):
            return scratch.save(links)

    links = find_links_by_keys(array(*map(key_if_shared, _BLOCKING_KEYS)), profiles)

    # Similar surnames form sub-blocks of a block whose only unscored pairs are those where both ids matched the hub.
    block_fields = ("birth_date", "first_name")
    multi_link_keys = scratch.save(
        links.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    candidates = apply_bloom_filter(
        profiles.withColumn("key", key_if_shared(block_fields)), multi_link_keys
    )
    variants = array_append(
        deletion_variants(left("surname", lit(_SURNAME_LETTERS)), 1), soundex("surname")
    )
    variant_keys = transform(
        variants, lambda variant: key_if_shared(block_fields, variant)
    )
    fuzzy_links = find_links_by_keys(
        variant_keys, scratch.save(candidates.join(multi_link_keys, "key", "semi"))
    )
    return scratch.save(links.union(fuzzy_links).drop("key").distinct())


def _find_links_in_blocks(
    members: DataFrame, model: MatchModel, threshold: float, scratch: Scratch
) -> DataFrame:
    """Find links within each blocking ``key``, larger id first, skipping pairs where both ids match the hub."""
    profile = col("profile")
    tile_keys = ["key", "tile"]
    hub = coalesce(
        "hub",
        first(profile).over(
            Window.partitionBy(*tile_keys).orderBy("profile.patient_id")
        ),
    )
    matches_hub = (profile["patient_id"] != col("hub.patient_id")) & (
        model.probability(profile, col("hub")) >= threshold
    )
    # Set the partition count explicitly, because Spark would otherwise base it on the join's small input.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged = (
        _assign_tiles(members, scratch)
        .repartition(num_partitions, *tile_keys)
        .withColumn("hub", hub)
        .select(
            *tile_keys,
            "profile",
            "side",
            when(matches_hub, 1).otherwise(0).alias("settled"),
        )
    )
    right = flagged.toDF(*tile_keys, "other", "other_side", "other_settled")
    return (
        flagged.join(right.hint("merge"), tile_keys)
        .filter(col("side") + col("other_side") == 0)
        .filter(
            (profile["patient_id"] > col("other.patient_id"))
            & (col("settled") + col("other_settled") < 2)
        )
        .select(
            "key",
            "profile.patient_id",
            "other.patient_id",
            model.probability(profile, col("other")),
        )
        .toDF("key", "patient_id", "matched_id", "match_probability")
        .filter(col("match_probability") >= threshold)
    )


def _assign_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per block member and ``tile``, which pairs the member's bucket with itself or another.

    The two buckets have opposite values of ``side``. Most blocks are a single tile. Members of larger
    blocks also carry the block's ``hub`` profile.
    """
    bucket_counts = members.groupBy("key").agg(
        ceil(count("*") / _IDS_PER_BUCKET).alias("shares")
    )
    large_blocks = members.join(
        scratch.save(bucket_counts.filter(col("shares") > 1)), "key"
    )
    hubs = scratch.save(
        large_blocks.groupBy("key", "shares").agg(
            min_by("profile", "profile.patient_id").alias("hub")
        )
    )
    num_buckets = coalesce("shares", lit(1))
    return (
        members.join(hubs, "key", "left")
        .withColumn("share", pmod(F.hash("profile.patient_id"), num_buckets))
        .withColumn("facing", explode(sequence(lit(0), num_buckets - 1)))
        .withColumn(
            "tile", least("share", "facing") * num_buckets + greatest("share", "facing")
        )
        .select(
            "key",
            "tile",
            "profile",
            "hub",
            (col("share") - col("facing")).alias("side"),
        )
    )


def assign_person_ids(
    profiles: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per id, with the ``person_id`` of its connected component.

    ``matched_id`` and ``match_probability`` give the highest-scoring link found for the id, for
    manual review. Both are null for unmatched ids.
    """
    best_links = (
        links.union(links.select("matched_id", "patient_id", "match_probability"))
        .groupBy("patient_id")
        .agg(F.max(struct("match_probability", "matched_id")).alias("link"))
    )
    nodes = profiles.select(col("patient_id").alias("node"))
    components = connected_components(
        nodes, links.drop("match_probability"), scratch
    ).toDF("patient_id", "person_id", "ids")
    joined = components.join(best_links, "patient_id", "left")
    return joined.select(
        *components.columns, "link.matched_id", "link.match_probability"
    )


def split_train_holdout(
    survivors: DataFrame, holdout_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Split resolved merges into training and holdout sets, with no person in both."""
    is_holdout = F.abs(F.hash("survivor_id") / 2**31) < holdout_fraction
    merges = survivors.select("patient_id", "survivor_id")
    return merges.filter(~is_holdout), merges.filter(is_holdout)


def compute_merge_recall(
    linked: DataFrame, profiles: DataFrame, merges: DataFrame
) -> ModelScore:
    """Compute recall on known merges for the linkage and for the baseline of exact names and birth date."""
    merged_ids = merges.select(explode(array(*merges.columns)).alias("patient_id"))
    person_ids = apply_bloom_filter(
        linked.select("patient_id", "person_id"), merged_ids
    )
    pairs = with_profiles(
        merges, apply_bloom_filter(profiles, merged_ids).join(person_ids, "patient_id")
    )
    field_matches = {
        name: col("one")[name] == col("other")[name]
        for name in ("person_id", *BASELINE_FIELDS)
    }
    baseline_match = reduce(
        lambda acc, condition: acc & condition,
        (field_matches[name] for name in BASELINE_FIELDS),
    )
    recall_exprs = (
        avg(when(is_match, 1).otherwise(0))
        for is_match in (field_matches["person_id"], baseline_match)
    )
    return ModelScore(
        "patient_linkage", "recall", *pairs.agg(*recall_exprs, count("*")).first()
    )


def compute_false_link_scores(
    links: DataFrame, profiles: DataFrame
) -> list[ModelScore]:
    """Compute the model's expected false link rate and the fraction of links with conflicting birth dates.

    Both are proxy metrics, because merge notices never report false links.
    """
    expected_rate, link_count = links.agg(
        avg(1 - col("match_probability")), count("*")
    ).first()
    birth_date_differs = when(
        col("one.birth_date") != col("other.birth_date"), 1
    ).otherwise(0)
    (conflict_rate,) = (
        with_profiles(links.drop("match_probability"), profiles)
        .agg(avg(birth_date_differs))
        .first()
    )
    return [
        ModelScore(
            "patient_linkage", "expected_false_links", expected_rate, None, link_count
        ),
        ModelScore(
            "patient_linkage",
            "links_with_other_birth_date",
            conflict_rate,
            None,
            link_count,
        ),
    ]


def link_patients(
    records: DataFrame,
    survivors: DataFrame,
    store: ModelStore,
    scratch: Scratch,
    threshold: float = 0.5,
) -> DataFrame:
    """Fit the model on the training split of resolved merges, link all ids, and store the model and its scores.

    Intermediate PII is deleted as soon as the ids are linked.
    """
    training, holdout = split_train_holdout(survivors)
    with Scratch(records.sparkSession) as pii_scratch:
        profiles = build_id_profiles(records, pii_scratch)
        model = MatchModel.fit(profiles, with_profiles(training, profiles))
        m_probs = {
            f"{field}_{outcome}": prob
            for field in MATCH_FIELDS
            for outcome, prob in model.shares[field].items()
        }
        store.save_table(
            "patient_linkage",
            create_single_row_df(
                store.spark, prior_log_odds=model.prior_log_odds, **m_probs
            ),
        )
        links = find_likely_links(profiles, model, pii_scratch, threshold)
        linked = scratch.save(assign_person_ids(profiles, links, pii_scratch))
        for score in (
            compute_merge_recall(linked, profiles, holdout),
            *compute_false_link_scores(links, profiles),
        ):
            store.report(score)
    return linked
