"""Checkpoint that tracks the progress of the latest warehouse refresh."""

from __future__ import annotations

import json
from collections.abc import Sequence

from fraudmart.storage.files import StoragePath


class UnfinishedRefreshError(RuntimeError):
    """A job did not complete, so the warehouse tables may be inconsistent."""


class RunCheckpoint:
    """A JSON file that stores a run ID and its pending steps. A partially written file counts as no progress."""

    def __init__(self, path: StoragePath):
        self._file = path

    def record(self, run_id: str, pending: Sequence[str]) -> None:
        self._file.write_text(json.dumps({"run": run_id, "pending": pending}))

    def begin(self, job: str) -> None:
        """Mark ``job`` as pending before it modifies tables outside a refresh.

        An interrupted refresh can no longer be resumed after this call.
        """
        self.record("", sorted({*self.unfinished(), job}))

    def end(self, job: str) -> None:
        self.record("", [step for step in self.unfinished() if step != job])

    def unfinished(self) -> list[str]:
        """Return all pending steps and jobs."""
        return self._read().get("pending", [])

    def pending_steps(self, run_id: str) -> list[str]:
        """Return the pending steps for ``run_id``; empty if it has completed or is not the checkpointed run."""
        state = self._read()
        return state["pending"] if state.get("run") == run_id else []

    def is_complete(self) -> bool:
        return self._read().get("pending") == []

    def _read(self) -> dict:
        try:
            return json.loads(self._file.read_text()) if self._file.exists() else {}
        except json.JSONDecodeError:
            return {"pending": ["a job whose record is torn"]}
