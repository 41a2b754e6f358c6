"""A file-based single-writer lock for storage without native locking.

Each writer creates a uniquely named lock file, then lists the folder for others. If two writers race, at
least one sees the other and backs off. This requires storage with list-after-write consistency.
"""

import random
import socket
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from platterwatch import files

# Racing writers may both back off, so they retry after a random delay to let one acquire the lock.
MAX_LOCK_ATTEMPTS = 4
MAX_BACKOFF_SECONDS = 0.2


class StoreBusy(Exception):
    """Another run is writing to the store, or died while it was."""


@dataclass(frozen=True)
class StoreLock:
    location: str

    def confirm(self) -> None:
        """Raise ``StoreBusy`` if another run has revoked this lock as stale."""
        if files.exists(f"{self.location}.revoked"):
            raise StoreBusy("Another run has taken the store over.")


@contextmanager
def sole_writer(folder: str, take_over: bool = False) -> Iterator[StoreLock]:
    """Hold the exclusive write lock within the context, or raise ``StoreBusy``. ``take_over`` revokes existing locks."""
    lock_id = uuid.uuid4().hex
    for holder_id in _list_lock_holders(folder) if take_over else ():
        files.write_bytes(f"{folder}/{holder_id}.revoked", b"")
    for _ in range(MAX_LOCK_ATTEMPTS):
        files.write_bytes(
            f"{folder}/{lock_id}.claim",
            f"{socket.gethostname()} {datetime.now(UTC).isoformat()}".encode(),
        )
        try:
            if not (other_holders := _list_lock_holders(folder) - {lock_id}):
                yield StoreLock(f"{folder}/{lock_id}")
                return
        finally:
            filesystem, path = files.resolve_filesystem(f"{folder}/{lock_id}.claim")
            filesystem.delete_file(path)
        time.sleep(random.uniform(0, MAX_BACKOFF_SECONDS))
    raise StoreBusy(
        f"Another run is writing; see {folder}/{min(other_holders)}.claim. If it has died, take the store over."
    )


def _list_lock_holders(folder: str) -> set[str]:
    markers = [entry.base_name.partition(".") for entry in files.children(folder)]
    return {lock_id for lock_id, _, ext in markers if ext == "claim"} - {
        lock_id for lock_id, _, ext in markers if ext == "revoked"
    }
