"""Lease-based table locks that serialize writes, so a stream can append to a table during compaction.

Each writer creates its own marker file and acquires the lock if no other unexpired marker exists. A heartbeat thread
renews the marker while the lock is held, so a crashed writer's lock expires after ``LEASE_SECONDS``.
"""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from quotelake.sources import files

LEASE_SECONDS = 120
RETRY_SECONDS = 0.5

_held_locks: ContextVar[tuple[str, ...]] = ContextVar("held", default=())


@contextmanager
def exclusive(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold an exclusive, reentrant lock on the table at ``path``, blocking until it is available."""
    if path in _held_locks.get():
        yield
        return
    lock_dir = f"{path}/_writers"
    while True:
        with files.marker_file(spark, lock_dir) as marker_name:
            mtimes = files.get_modification_times(spark, lock_dir)
            now = mtimes.pop(marker_name)
            if all(now - mtime > LEASE_SECONDS for mtime in mtimes.values()):
                with _hold_lock(spark, path, f"{lock_dir}/{marker_name}"):
                    yield
                return
        time.sleep(RETRY_SECONDS * random.random())


@contextmanager
def _hold_lock(spark: SparkSession, path: str, marker: str) -> Iterator[None]:
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            files.write_text(spark, marker)

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    token = _held_locks.set((*_held_locks.get(), path))
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        _held_locks.reset(token)
