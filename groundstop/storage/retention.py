"""Cleanup of superseded or orphaned output written by the current run."""

import time
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from groundstop.storage.location import Location, ManagedFolder

# Use this grace period to track the run's output but delete it only on request.
MANUAL_CLEANUP = timedelta.max


class RetentionManager:
    """Tracks the folders this run wrote under each store's ``home`` and when they became unused.

    Each write deletes folders that have been unused for ``grace_period``, which must exceed the
    longest query on the warehouse. Output from earlier runs is never deleted;
    ``jobs.upkeep.unused_folders`` lists it.
    """

    def __init__(self, grace_period: timedelta) -> None:
        self._grace = grace_period
        self._last_write: dict[str, float] = {}
        self._idle_since: dict[str, dict[str, float | None]] = {}

    @contextmanager
    def writing(self, home: Location, folder: str) -> Iterator[None]:
        """Mark a new folder as unused if the enclosed write fails."""
        try:
            yield
        except BaseException:
            self._folders(home)[folder] = time.monotonic()
            raise

    def after_write(self, home: Location, new_folders: Iterable[str]) -> None:
        """Delete a store's expired folders and start tracking the newly written ones.

        Folders superseded by the previous write are retained, as a job may still diff against them.
        """
        now = time.monotonic()
        since_last_write = timedelta(seconds=now - self._last_write.get(home.path, now))
        self.free(home, max(self._grace, since_last_write))
        self._last_write[home.path] = now
        self._folders(home).update(dict.fromkeys(new_folders))

    def note_used(self, home: Location, used_folders: Collection[str]) -> None:
        """Start the grace period for a store's tracked folders that are no longer in use."""
        folders = self._folders(home)
        now = time.monotonic()
        for folder, idle_since in folders.items():
            if idle_since is None and folder not in used_folders:
                folders[folder] = now

    def free(self, home: Location, grace_period: timedelta) -> int:
        """Delete a store's folders unused for ``grace_period`` and return the bytes freed."""
        folders = self._folders(home)
        cutoff = time.monotonic() - grace_period.total_seconds()
        freed_bytes = 0
        for folder, idle_since in list(folders.items()):
            if idle_since is not None and idle_since <= cutoff:
                expired_folder = ManagedFolder(home.spark, (home / folder).path)
                freed_bytes += expired_folder.size()
                expired_folder.discard()
                del folders[folder]
        return freed_bytes

    def _folders(self, home: Location) -> dict[str, float | None]:
        return self._idle_since.setdefault(home.path, {})
