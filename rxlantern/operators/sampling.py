"""Exact-size sampling."""

from pyspark.sql import Column, DataFrame

# Hashes are uniformly distributed, so oversampling by this factor almost always yields enough rows.
_OVERSAMPLING_FACTOR = 1.5


def take_smallest_by_hash(
    rows: DataFrame, row_hash: Column, size: int, *tiebreak: str
) -> DataFrame:
    """Return the ``size`` rows with the lowest 64-bit ``row_hash``, or all if there are fewer.

    A plain sort and limit would send ``size`` rows from every partition to one task. Instead, rows
    are first filtered by a hash threshold, which is raised if too few remain. ``rows`` is scanned
    several times and should be stored or checkpointed.
    """
    fraction = _OVERSAMPLING_FACTOR * (size + 1) / max(rows.count(), 1)
    while fraction < 1:
        candidates = rows.filter(row_hash < int((2 * fraction - 1) * 2**63))
        if candidates.count() >= size:
            return candidates.orderBy(row_hash, *tiebreak).limit(size)
        fraction *= 2
    return rows.orderBy(row_hash, *tiebreak).limit(size)
