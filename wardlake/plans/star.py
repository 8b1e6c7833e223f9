"""Star schema of stays for dashboards: a narrow fact table and four dimensions with stable surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_size, count, lit, when

from wardlake.functions.masking import pack_pseudonyms, unpack_pseudonyms
from wardlake.operators.guards import reconcile_row_counts
from wardlake.operators.joins import apply_bloom_filter, join_null_safe
from wardlake.operators.ranking import latest_per_key, with_sequential_ids
from wardlake.storage.changes import upsert
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import LayoutStrategy, Table, balanced, per_task

# Maps each dimension to its natural key column in stays. Null is treated as a regular dimension member.
DIMENSIONS = {
    "patient": "patient_id",
    "hospital": "hospital_id",
    "department": "department",
    "diagnosis": "diagnosis_code",
}
_GROWING_DIMENSION = "patient"
KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
MEASURES = (
    "admission_date",
    "discharge_date",
    "length_of_stay_days",
    "readmission_flag",
)


def fact_table(lake: Lake) -> Table:
    return lake.table("gold", "fact_stay", lake.by_month("admission_date"))


def dimension_table(lake: Lake, name: str) -> Table:
    return lake.table("gold", f"dim_{name}")


def load_star(
    lake: Lake, stays: DataFrame, hospitals: DataFrame, diagnosis_codes: DataFrame
) -> None:
    """Upsert facts from materialised ``stays``, which may be all of silver or only the changed rows.

    Surrogate keys never change, and new keys are greater than all existing ones. Dimensions are
    written first to preserve referential integrity. The load is idempotent.
    """
    current_codes = latest_per_key(diagnosis_codes, ["diagnosis_code"], ["valid_from"])
    attributes = {
        "hospital": hospitals.select("hospital_id", "hospital_name", "region"),
        "diagnosis": current_codes.select("diagnosis_code", "description"),
    }
    with Scratch(lake.spark) as scratch:
        keyed_stays = stays
        for name, column in DIMENSIONS.items():
            dim_df = _update_dimension(
                lake, name, stays.select(column), attributes, scratch
            )
            if name == _GROWING_DIMENSION:
                keyed_stays, dim_df = pack_pseudonyms(
                    keyed_stays, column
                ), pack_pseudonyms(
                    apply_bloom_filter(dim_df, stays.select(column)), column
                )
            keyed_stays = join_null_safe(
                keyed_stays, dim_df.select(f"{name}_key", column), [column], "left"
            )

        has_all_keys = array_size(array_compact(array(*KEYS))) == len(KEYS)
        facts, (fact_count, matched_count) = scratch.save_with_totals(
            keyed_stays.select(*KEYS, *MEASURES),
            count("*"),
            count(when(has_all_keys, 1)),
        )
        reconcile_row_counts(stays.count(), facts=fact_count)
        reconcile_row_counts(fact_count, facts_with_all_members=matched_count)
        _upsert_changed_rows(
            fact_table(lake),
            facts,
            ["patient_key", "admission_date"],
            scratch,
            per_task,
        )


def read_star(lake: Lake) -> DataFrame:
    """Return the fact table joined to its four dimensions."""
    stays = fact_table(lake).read()
    for name in DIMENSIONS:
        stays = stays.join(dimension_table(lake, name).read(), f"{name}_key")
    return stays


def _update_dimension(
    lake: Lake,
    name: str,
    incoming: DataFrame,
    attributes: Mapping[str, DataFrame],
    scratch: Scratch,
) -> DataFrame:
    table = dimension_table(lake, name)
    surrogate_key = f"{name}_key"
    column = DIMENSIONS[name]
    table.recover()
    existing = (
        table.read()
        if table.exists()
        else incoming.limit(0).withColumn(surrogate_key, lit(0).cast("bigint"))
    )
    max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
    if name == _GROWING_DIMENSION:
        candidates = pack_pseudonyms(apply_bloom_filter(existing, incoming), column)
        unmatched = unpack_pseudonyms(
            join_null_safe(
                pack_pseudonyms(incoming, column).distinct(),
                candidates,
                [column],
                "anti",
            ),
            column,
        )
    else:
        unmatched = join_null_safe(incoming.distinct(), existing, [column], "anti")
    new_rows = with_sequential_ids(unmatched, surrogate_key, max_key + 1, scratch)
    if name in attributes:
        dim_df = (
            existing.select(surrogate_key, column)
            .union(new_rows)
            .join(attributes[name], column, "left")
        )
        _upsert_changed_rows(table, dim_df, [surrogate_key], scratch)
    elif not table.exists() or not new_rows.isEmpty():
        table.append(new_rows, per_task)
    return table.read()


def _upsert_changed_rows(
    table: Table,
    rows: DataFrame,
    key_columns: list[str],
    scratch: Scratch,
    layout: LayoutStrategy = balanced,
) -> None:
    table.recover()
    if table.exists():
        existing = apply_bloom_filter(table.read_near(rows), rows.select(*key_columns))
        rows = scratch.save(join_null_safe(rows, existing, rows.columns, "anti"))
    upsert(table, rows, key_columns, layout)
