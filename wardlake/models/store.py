"""Storage for trained models and their holdout evaluation scores."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.functions.dates import run_timestamp, utc_now
from wardlake.operators.literals import create_single_row_df
from wardlake.storage import files
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "complete"


@dataclass(frozen=True)
class ModelScore:
    """A metric for a model and its baseline on ``rows`` holdout rows. Undefined values are None."""

    model: str
    measure: str
    value: float | None
    baseline: float | None
    rows: int


@dataclass(frozen=True)
class ModelStore:
    """The ``models`` area of a lake. Scores are appended to ``models.scores``."""

    lake: Lake

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def table(self, name: str) -> Table:
        return self.lake.table("models", name)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with a tabular model or result and read it back."""
        self.table(name).overwrite(df)
        return self.table(name).read()

    def save_fitted(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save an MLlib model as a new version, keeping earlier versions, and reload it.

        Reloading drops the training summary, which cannot be serialized for tasks.
        """
        version_dir = self.lake.folder("models", name, f"{utc_now():%Y%m%dT%H%M%S%f}")
        model.save(version_dir)
        files.write_text_atomic(self.spark, f"{version_dir}/{_COMPLETION_MARKER}")
        return PipelineModel.load(version_dir)

    def load_fitted(self, name: str) -> PipelineModel:
        """Load the latest model version that has a completion marker."""
        for version_dir in reversed(
            files.list_children(self.spark, self.lake.folder("models", name))
        ):
            if files.exists(self.spark, f"{version_dir}/{_COMPLETION_MARKER}"):
                return PipelineModel.load(version_dir)
        raise FileNotFoundError(
            f"no model named {name} has been trained in {self.lake.root}"
        )

    def report(self, score: ModelScore) -> None:
        log.info("%s", score)
        score_df = create_single_row_df(
            self.spark, **vars(score), run_time=run_timestamp()
        )
        dtypes = {"value": "double", "baseline": "double", "rows": "bigint"}
        self.table("scores").append(
            score_df.withColumns(
                {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
            )
        )
