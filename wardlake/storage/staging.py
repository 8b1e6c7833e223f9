"""The ``<table>.pending`` staging directory, which holds a change's files until all are written."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardlake.errors import UnfinishedChangeError
from wardlake.storage import files

# Commit states, in order: staged files fully written, replaced rows removed, files moved into the table.
STAGED = "_staged"
CLEARED = "_cleared"
APPLIED = "_applied"


@dataclass(frozen=True)
class Staging:
    """Stages at most one change. A single manifest file is renamed at each step, so the state is unambiguous."""

    spark: SparkSession
    table_path: str

    @property
    def rows(self) -> str:
        return f"{self._folder}/rows"

    def describe(self, manifest: dict) -> None:
        """Write the manifest, marking the staged files complete. After this, an interrupted change rolls forward."""
        files.write_text_atomic(
            self.spark, f"{self.rows}/{STAGED}", json.dumps(manifest)
        )

    def unfinished_state(self) -> str | None:
        return next(
            (
                state
                for state in (STAGED, CLEARED)
                if files.exists(self.spark, f"{self.rows}/{state}")
            ),
            None,
        )

    def description(self, state: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.rows}/{state}"))

    def advance(self, from_state: str, to_state: str) -> None:
        files.rename(self.spark, f"{self.rows}/{from_state}", f"{self.rows}/{to_state}")

    def require_finished(self) -> None:
        if self.unfinished_state():
            raise UnfinishedChangeError(
                f"{self.table_path} is being changed; wait for that job, or run it again if it has stopped"
            )

    def note_rewrite(self) -> None:
        files.write_bytes(self.spark, self._rewrite_note, uuid.uuid4().hex.encode())

    def last_rewrite(self) -> str:
        """Return a token that changes whenever data files are replaced, but not on appends."""
        return (
            files.read_text(self.spark, self._rewrite_note)
            if files.exists(self.spark, self._rewrite_note)
            else ""
        )

    @property
    def _folder(self) -> str:
        return f"{self.table_path.rstrip('/')}.pending"

    @property
    def _rewrite_note(self) -> str:
        return f"{self._folder}/last_rewrite"
