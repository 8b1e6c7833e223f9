"""Table locations and partitioning for the bronze, silver and gold layers."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from wardlake.storage.partitioning import Partitioning
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table

UNPARTITIONED = Partitioning()
BY_HOSPITAL = Partitioning("hospital_id")
BY_DEPARTMENT = Partitioning("department")


@dataclass(frozen=True)
class Lake:
    """A data lake in which ``<root>/<area>/<name>`` is registered as the table ``<prefix><area>.<name>``.

    Enable ``month_folders`` for large lakes, so a merge or rollback reads and rewrites only the
    affected monthly partitions. In a small lake it would only create many small files. When
    ``redacted`` is set, silver and gold also mask the doctor and the patient's details in notes. A
    secret ``salt`` prevents silver's pseudonyms from being guessed.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    month_folders: bool = False
    redacted: bool = False
    salt: str = field(default="", repr=False)

    @classmethod
    def temporary(cls, spark: SparkSession, month_folders: bool = False) -> "Lake":
        """Create an empty lake with a unique database prefix. It lasts until the application ends."""
        return cls(
            spark, Scratch(spark).path, f"tmp_{uuid.uuid4().hex[:12]}_", month_folders
        )

    def folder(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def database(self, area: str) -> str:
        return self.prefix + area

    def table(
        self, area: str, name: str, partitioning: Partitioning = UNPARTITIONED
    ) -> Table:
        return Table(
            self.spark,
            f"{self.database(area)}.{name}",
            self.folder(area, name),
            partitioning,
        )

    def by_month(self, date_column: str, within: str | None = None) -> Partitioning:
        """Partition by the column ``within``, then by the month of ``date_column`` if ``month_folders`` is set."""
        return Partitioning(within, date_column if self.month_folders else None)

    @property
    def bronze(self) -> Table:
        return self.table(
            "bronze",
            "patient_raw",
            self.by_month("ingestion_timestamp", within="hospital_id"),
        )

    @property
    def silver(self) -> Table:
        return self.table(
            "silver",
            "patient_clean",
            self.by_month("admission_date", within="department"),
        )
