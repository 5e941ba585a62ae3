"""Atomic commits for plain Parquet and text folders, using versioned manifests.

Spark writes each output to a new folder. A small numbered JSON manifest then lists the folders
in the current version (an ``Edition``). Readers use the highest-numbered manifest, so they never
see a partial write, and output left by an interrupted run is never referenced.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from groundstop.errors import WriteConflictError
from groundstop.storage.location import Location

PartitionFolders = dict[str, list[str]]

# Five-minute loads commit 100,000 manifests a year. Sharding them keeps directory listings short.
EDITIONS_PER_SHELF = 1000


@dataclass(frozen=True)
class Edition:
    """The manifest of one committed version: its folders by partition and its load progress."""

    number: int = 0
    parts: PartitionFolders = field(default_factory=dict)
    covered_until: str | None = None
    built_from: dict[str, str] = field(default_factory=dict)
    notes: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned manifests stored under one folder. Supports only one writer at a time."""

    home: Location

    def current(self) -> Edition:
        """Return the latest manifest, or an empty one if nothing has been committed."""
        for shard in reversed(self.home.find("editions/*")):
            if manifest_file := self.home.find_last(f"{shard}/*.json"):
                return Edition(**json.loads(manifest_file.read_text()))
        return Edition()

    def new_folder(self) -> str:
        """Generate a unique relative path for a new data folder."""
        return f"data/{uuid4().hex}"

    def path_of(self, folder: str) -> str:
        """Resolve a partition folder's path. External paths are returned unchanged."""
        return (self.home / folder).path if folder.startswith("data/") else folder

    def publish(self, updated: Edition) -> None:
        """Commit an updated copy of the current manifest as the next version."""
        edition = replace(updated, number=updated.number + 1)
        shard = edition.number // EDITIONS_PER_SHELF
        target = self.home / f"editions/{shard:09}/{edition.number:012}.json"
        try:
            target.create_text(json.dumps(asdict(edition)))
        except FileExistsError as error:
            raise WriteConflictError(
                f"another writer changed {self.home.path}; run again"
            ) from error

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned output folders for a retention policy to delete."""
        referenced = [
            folder for folders in self.current().parts.values() for folder in folders
        ]
        used = {"/".join(folder.split("/")[:3]) for folder in referenced}
        written = self.home.find("data/*/{*=*,_temporary}")
        return [self.path_of(folder) for folder in written if folder not in used]
