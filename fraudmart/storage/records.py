"""Small JSON records of job state that survive an interrupted write."""

from __future__ import annotations

import json
from contextlib import suppress

from fraudmart.storage.folder import TableFolder


class DoubleBufferedRecord:
    """Alternates writes between two files, so a torn write leaves the previous version intact. Single writer only."""

    def __init__(self, folder: TableFolder, name: str):
        self._files = [folder.file(f"{name}.{slot}.json") for slot in range(2)]

    def read(self) -> dict:
        """Return the content of the last complete write, or an empty dict if there is none."""
        return self._latest()["content"]

    def write(self, content: dict) -> None:
        serial = self._latest()["serial"] + 1
        self._files[serial % 2].write_text(
            json.dumps({"serial": serial, "content": content})
        )

    def _latest(self) -> dict:
        versions = [{"serial": -1, "content": {}}]
        for file in filter(lambda file: file.exists(), self._files):
            with suppress(json.JSONDecodeError):
                versions.append(json.loads(file.read_text()))
        return max(versions, key=lambda version: version["serial"])
