"""Maintain the current state of each visit from HL7 messages that may arrive out of order.

Each message is a full snapshot of the visit, so the most recently sent one takes precedence. A
cancelled visit is deleted from the visit table and a tombstone is kept in ``<table>_cancellations``;
otherwise a late-arriving older message would reinsert the visit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.functions.masking import pseudonym
from wardlake.operators.ranking import latest_per_key
from wardlake.operators.stays import normalize
from wardlake.sources.hl7_feed import CANCEL
from wardlake.storage.changes import replace_rows, read_matching_rows
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table

VISIT_KEY = ("hospital_id", "visit_number")
VISIT_COLUMNS = (
    *VISIT_KEY,
    "patient_id",
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "event_type",
    "sent_at",
)
_TIE_BREAKERS = ("control_id", "source_file_id", "source_position")


def filter_valid_visit_messages(messages: DataFrame) -> DataFrame:
    """Return the messages with a non-null visit key and ``sent_at``."""
    has_hospital, has_visit, has_sent_at = (
        col(name).isNotNull() for name in (*VISIT_KEY, "sent_at")
    )
    return messages.filter(has_hospital & has_visit & has_sent_at)


def apply_visit_events(visits: Table, messages: DataFrame) -> None:
    """Idempotently apply a batch of parsed messages as upserts and deletes."""
    cancellations = visits.companion("cancellations")
    visits.recover()
    order_by = ["sent_at", *_TIE_BREAKERS]
    is_cancel = col("event_type").eqNullSafe(CANCEL)
    incoming = (
        normalize(
            latest_per_key(filter_valid_visit_messages(messages), VISIT_KEY, order_by)
        )
        .withColumn("patient_id", pseudonym())
        .select(*VISIT_COLUMNS, *_TIE_BREAKERS)
    )
    with Scratch(visits.spark) as scratch:
        incoming = scratch.save(incoming)
        candidates = incoming.withColumn("is_stored", lit(False))
        for table in filter(Table.exists, (visits, cancellations)):
            stored = read_matching_rows(table, incoming.select(*VISIT_KEY))
            candidates = candidates.unionByName(
                stored.withColumn("is_stored", lit(True))
            )
        latest = latest_per_key(candidates, VISIT_KEY, [*order_by, "is_stored"])
        changes = scratch.save(latest.filter(~col("is_stored")).drop("is_stored"))

        # Write tombstones last, so that a retry still treats the cancellation as new and deletes the visit.
        replace_rows(visits, changes.select(*VISIT_KEY), changes.filter(~is_cancel))
        if not changes.filter(is_cancel).isEmpty():
            cancellations.append(changes.filter(is_cancel))
