"""Storage for temporary, run-scoped snapshots and persistent tables."""

from armsize.storage.scratch import (
    is_planning,
    planning_only,
    release_scratch,
    scratch_folder,
    scratch_scope,
    snapshot,
)
from armsize.storage.table import StoredTable

__all__ = [
    "StoredTable",
    "is_planning",
    "planning_only",
    "release_scratch",
    "scratch_folder",
    "scratch_scope",
    "snapshot",
]
