"""Version history of a catalog object's definition, stored as small, immutable, numbered JSON files."""

from __future__ import annotations

import json
from typing import Any

from tillroll.sources.folders import Folder


class VersionLog:
    """An append-only log of definitions, each a dict with a ``version`` number starting at 1."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def latest(self) -> dict[str, Any] | None:
        file_name = self._folder.last_name("*.json")
        return json.loads(self._folder.read_text(file_name)) if file_name else None

    def read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_format_file_name(version)))

    def add(self, definition: dict[str, Any]) -> None:
        """Commit a definition atomically. If two writers commit the same version, the second fails."""
        self._folder.add_text(
            _format_file_name(definition["version"]), json.dumps(definition)
        )


def _format_file_name(version: int) -> str:
    return f"{version:010d}.json"
