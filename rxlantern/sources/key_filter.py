"""Filter large tables by a set of keys without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rxlantern.runtime import materialize

# Maximum keys to push down as an IN predicate, which lets the scan skip row groups and pages.
MAX_PUSHED_KEYS = 1000

# Maximum keys to broadcast to the executors (tens of megabytes).
MAX_BROADCAST_KEYS = 2_000_000


class KeyFilter:
    """Filter on an integer key column. Shuffles only if the key set is too large to broadcast."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self._keys = rows.select(column).dropna()
        self._few = [key for (key,) in self._keys.take(MAX_PUSHED_KEYS + 1)]
        if len(self._few) > MAX_PUSHED_KEYS:
            self._keys = materialize(self._keys.distinct())
            if self._keys.count() <= MAX_BROADCAST_KEYS:
                self._keys = broadcast(self._keys)

    def apply(self, rows: DataFrame) -> DataFrame:
        if len(self._few) > MAX_PUSHED_KEYS:
            return rows.join(self._keys, self.column, "left_semi").select(*rows.columns)
        key_literals = ", ".join(f"{key:d}L" for key in sorted(set(self._few)))
        return rows.filter(
            f"{self.column} IN ({key_literals})" if key_literals else "false"
        )
