"""Latest-wins merge of new records into a keyed table (an upsert without a table format).

The merge is a union followed by one ranked pick per key, so it is idempotent (merging the
same records again changes nothing) and independent of arrival order and batch split, as
long as ``order`` totally orders the versions of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.versions import latest_per_key


def merge_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Rows of ``current`` and ``updates`` (same columns), keeping per key the row that is
    greatest by ``order``; exact copies collapse to one."""
    both = current.unionByName(updates.select(*current.columns))
    return latest_per_key(both, keys, [F.col(c).desc() for c in order])
