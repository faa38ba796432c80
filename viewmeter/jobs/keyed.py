"""State tables that let an update read only the affected keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmeter.operators.skew import lookup_join
from viewmeter.sources.store import MergeTable, Store

_HASH_SLOTS = 1 << 16
# Above this many slots, nearly every row group matches and predicate pushdown has no benefit.
_MAX_FILTER_SLOTS = 1 << 12


@dataclass(frozen=True, kw_only=True)
class KeyedTable(MergeTable):
    """A table whose parts are sorted by a hash of ``key`` to enable Parquet row group skipping."""

    key: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "slot", f"pmod(xxhash64({self.key}), {_HASH_SLOTS})")

    def parts_of(self, store: Store, updates: DataFrame) -> DataFrame:
        """Return the unmerged stored rows whose key is in ``updates``, using null-safe equality."""
        (slots,) = updates.agg(F.expr(f"collect_set({self.slot})")).first()
        slot_filter = (
            f"slot in ({', '.join(f'{slot}L' for slot in slots)})" if slots else "false"
        )
        stored_rows = store.read(
            self.name, slot_filter if len(slots) <= _MAX_FILTER_SLOTS else None
        )
        keyed_rows = stored_rows.selectExpr(
            "*", f"struct({self.key}) as _key", "xxhash64(*) as _spread"
        )
        join_keys = updates.selectExpr(f"struct({self.key}) as _key").distinct()
        return lookup_join(
            keyed_rows, join_keys, "_key", "_spread", "left_semi"
        ).select(stored_rows.columns)
