"""Tests for fuzzy matching and probabilistic record linkage on a synthetic population with known duplicates."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.builders import (
    MERGE_TYPES,
    RECORD_TYPES,
    make_arrow_table,
    bronze,
    make_record,
    sha,
)
from wardlake.identity.linkage import (
    build_id_profiles,
    find_likely_links,
    with_profiles,
)
from wardlake.identity.match_model import MATCH_FIELDS, OUTCOMES, MatchModel, holders
from wardlake.identity.matching import near_matches
from wardlake.identity.queries import learned_patient_linkage


def generate_population(num_unrelated: int) -> tuple[list[dict], set[frozenset[str]]]:
    """Generate households that share a surname and phone, with noisy duplicate registrations for some members."""
    rng = Random(6)

    def generate_name() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7)).title()

    first_names = [generate_name() for _ in range(60)]
    surnames = [generate_name() for _ in range(150)]
    records, duplicate_pairs = [], set()
    for household in range(400):
        surname = rng.choice(surnames)
        phone = f"555-010-{household:04}"
        for first_name in rng.sample(first_names, 3):
            patient_id = f"P{len(records)}"
            demographics = {
                "first_name": first_name,
                "last_name": surname,
                "date_of_birth": date(1940, 1, 1) + timedelta(rng.randrange(25_000)),
                "contact_number": phone,
                "email": rng.choice(
                    [f"{patient_id}@example.org", "none@none.invalid", None]
                ),
            }
            records.append(make_record(patient_id, **demographics))
            if rng.random() < 0.25:
                entry_errors = [
                    {"last_name": f"{surname}e"},
                    {"contact_number": "n/a"},
                    {"first_name": first_name.upper()},
                ]
                records.append(
                    make_record(
                        f"{patient_id}b", **demographics | rng.choice(entry_errors)
                    )
                )
                duplicate_pairs.add(frozenset((patient_id, f"{patient_id}b")))
    # Simulate a registration desk that enters the same placeholder birth date and phone for every patient.
    placeholders = {
        "date_of_birth": "1970-01-01",
        "contact_number": "555-010-9999",
        "email": None,
    }
    for i in range(700):
        names = {
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(surnames),
        }
        records.append(make_record(f"D{i}", **names, **placeholders))
    for i in range(num_unrelated):
        birth_date = date(1940, 1, 1) + timedelta(rng.randrange(25_000))
        names = {
            "first_name": rng.choice(first_names[:5]),
            "last_name": generate_name(),
        }
        records.append(
            make_record(
                f"S{i}",
                **names,
                date_of_birth=birth_date,
                contact_number=None,
                email=None,
            )
        )
    return records, duplicate_pairs


def test_skewed_block_generates_all_pairs_across_multiple_tasks(spark, scratch):
    records = [
        *(make_record(f"P{i}") for i in range(1000)),
        make_record("Q1", last_name="Dow"),
    ]
    pairs_df = near_matches(bronze(spark, *records), scratch)
    assert pairs_df.count() == pairs_df.distinct().count() == 1001 * 1000 // 2
    # Each task that generated pairs wrote one file, so rows per file measure skew regardless of read parallelism.
    assert (
        max(
            row["count"]
            for row in pairs_df.groupBy("_metadata.file_path").count().collect()
        )
        < 250_000
    )


def test_profile_value_frequencies_are_exact(spark, odd_records, scratch):
    unique_id_records = [
        {**record, "patient_id": f"P{i}"} for i, record in enumerate(odd_records[:150])
    ]
    profiles_df = build_id_profiles(bronze(spark, *unique_id_records), scratch)
    rows = profiles_df.collect()
    for field in MATCH_FIELDS:
        counts = Counter(row[field] for row in rows if row[field] is not None)
        assert all(row[holders(field)] == counts.get(row[field]) for row in rows)
    with pytest.raises(ValueError, match="nothing to learn"):
        MatchModel.fit(
            profiles_df,
            with_profiles(profiles_df.select("patient_id", lit("nobody")), profiles_df),
        )


@pytest.mark.parametrize("strangers", [0, 22_000])
def test_linkage_finds_held_out_duplicates_with_high_precision(
    spark, tmp_path, strangers
):
    records, duplicate_pairs = generate_population(strangers)
    labeled_pairs = sorted(map(sorted, duplicate_pairs))[::2]
    merge_pairs = [*labeled_pairs, (None, "P0"), ("P0", "P0")]
    merge_notices = [
        (i, *pair, "H1", "2024-01-01") for i, pair in enumerate(merge_pairs)
    ]
    null_fields = dict.fromkeys(
        ("first_name", "last_name", "date_of_birth", "contact_number", "email")
    )
    edge_cases = [
        make_record(None),
        make_record(" "),
        make_record("UNKNOWN"),
        make_record("X1", **null_fields),
        make_record("X2", **null_fields),
        records[0],
    ]
    pq.write_table(
        make_arrow_table(RECORD_TYPES, records + edge_cases),
        tmp_path / "patient_raw.parquet",
    )
    pq.write_table(
        make_arrow_table(MERGE_TYPES, merge_notices),
        tmp_path / "patient_merges.parquet",
    )

    rows = learned_patient_linkage(spark, str(tmp_path)).collect()
    ids_by_hash = {
        sha(patient_id): patient_id
        for patient_id in (*(record["patient_id"] for record in records), "X1", "X2")
    }
    assert sorted(row.patient_id for row in rows) == sorted(ids_by_hash)
    assert all(
        row.match_probability is None if row.ids == 1 else row.match_probability >= 0.5
        for row in rows
    )
    linked_pairs = {
        frozenset((ids_by_hash[left.patient_id], ids_by_hash[right.patient_id]))
        for left, right in combinations((row for row in rows if row.ids > 1), 2)
        if left.person_id == right.person_id
    }
    held_out_pairs = duplicate_pairs - set(map(frozenset, labeled_pairs))
    assert len(linked_pairs & held_out_pairs) >= 0.9 * len(held_out_pairs)
    assert len(linked_pairs & duplicate_pairs) >= 0.98 * len(linked_pairs)


def test_links_ids_that_do_not_match_the_minimum_id_in_their_block(spark, scratch):
    class SharedContactModel:
        def probability(self, left, right):
            return (
                (left["phone"] == right["phone"]) | (left["email"] == right["email"])
            ).cast("double")

    # Synthetic contacts. Birth date and surname form the only blocking key; the block's minimum ID, A, matches only D.
    contacts = {
        "A": ("1", "a"),
        "B": ("2", "b"),
        "C": ("2", "c"),
        "D": ("1", "d"),
        "E": ("3", "d"),
        "F": ("4", "f"),
    }
    rows = [
        (patient_id, patient_id, "doe", "1980-01-02", *contact, 1, 6, 6, 1, 1)
        for patient_id, contact in contacts.items()
    ]
    profiles_df = scratch.save(
        spark.createDataFrame(
            rows, ["patient_id", *MATCH_FIELDS, *map(holders, MATCH_FIELDS)]
        )
    )
    links = find_likely_links(profiles_df, SharedContactModel(), scratch).collect()
    assert sorted(link.patient_id + link.matched_id for link in links) == [
        "CB",
        "DA",
        "ED",
    ]


def test_match_probability_increases_with_rare_values_and_similar_surnames(spark):
    def score_pair(num_ids: int, left_fields: dict, right_overrides: dict) -> float:
        def build_profile(fields: dict):
            values = {field: fields.get(field, (None, None)) for field in MATCH_FIELDS}
            value_cols = (
                lit(value).cast("string").alias(field)
                for field, (value, _) in values.items()
            )
            count_cols = (
                lit(count).cast("int").alias(holders(field))
                for field, (_, count) in values.items()
            )
            return struct(*value_cols, *count_cols)

        outcome_probs = dict.fromkeys(
            MATCH_FIELDS, dict(zip(OUTCOMES, (0.85, 0.1, 0.05)))
        )
        model = MatchModel(
            math.log(0.1 / num_ids),
            outcome_probs,
            dict.fromkeys(MATCH_FIELDS, num_ids),
            dict.fromkeys(MATCH_FIELDS, 1.5),
        )
        pair_df = spark.range(1).select(
            build_profile(left_fields).alias("one"),
            build_profile(left_fields | right_overrides).alias("other"),
        )
        return pair_df.select(model.probability(col("one"), col("other"))).first()[0]

    name_fields = {"first_name": ("ida", 50)}
    for num_ids in (10_000, 20_000, 10**9):
        assert (
            score_pair(num_ids, name_fields | {"phone": ("5550100101", 60)}, {}) < 0.1
        )
        assert score_pair(num_ids, name_fields | {"phone": ("5550100101", 2)}, {}) > 0.9
    demographics = name_fields | {
        "birth_date": ("1980-01-02", 5),
        "surname": ("quill", 2),
    }
    similar_score, different_score = (
        score_pair(10_000, demographics, {"surname": (surname, 1)})
        for surname in ("quil", "roe")
    )
    assert similar_score > 0.5 > different_score
