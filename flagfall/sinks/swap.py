"""Commit fully written, staged files to a table directory using only renames.

Nothing is deleted. Replaced files are moved to the table's ``_replaced`` directory, which readers
ignore because its name starts with an underscore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from flagfall.storage import Location

STAGED_DIR = "_staged"
REPLACED_DIR = "_replaced"

_MANIFEST_FILE = "_replaces.json"


def write_manifest(staging_dir: Location, replaced_paths: Iterable[str]) -> None:
    """Atomically write a manifest of the table paths that the staged files will replace."""
    temp_file = staging_dir / f"{_MANIFEST_FILE}.draft"
    temp_file.write_text(json.dumps(list(replaced_paths)))
    temp_file.move_to(staging_dir / _MANIFEST_FILE)


def is_pending(staging_dir: Location) -> bool:
    """Return whether a manifest has been written but not yet marked as done."""
    return (staging_dir / _MANIFEST_FILE).exists()


def apply_manifest(staging_dir: Location, table_dir: Location) -> None:
    """Move the replaced paths out and the staged files in. Safe to retry after an interruption."""
    for path in json.loads((staging_dir / _MANIFEST_FILE).read_text()):
        backup = table_dir / REPLACED_DIR / staging_dir.name / path
        if not backup.exists():
            (table_dir / path).move_to(backup)
    _move_staged_files(staging_dir, table_dir)


def mark_done(staging_dir: Location) -> None:
    (staging_dir / _MANIFEST_FILE).move_to(staging_dir / f"{_MANIFEST_FILE}.done")


def move_to_replaced(folder: Location, path: str) -> None:
    """Move ``path``, if it exists, into the folder's ``_replaced`` directory."""
    if (folder / path).exists():
        (folder / path).move_to(folder / REPLACED_DIR / uuid.uuid4().hex / path)


def _move_staged_files(source: Location, target: Location) -> None:
    for entry in source.visible_children():
        try:
            entry.move_to(target / entry.name)
        except FileExistsError:
            # Data file names are unique, so an existing file was copied by an interrupted run.
            if "=" in entry.name:
                _move_staged_files(entry, target / entry.name)
