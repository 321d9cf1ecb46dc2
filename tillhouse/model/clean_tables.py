"""Access to the six clean tables that the model is built from."""

from functools import cache

from pyspark.sql import Column, DataFrame

from tillhouse.operators.joins import HotKeys, skew_join
from tillhouse.quality.entities import RETURNS
from tillhouse.quality.rules import Entity, EntityTables


class CleanTables:
    """Lazy accessor for each entity's clean table and hot keys.

    Rows are read from ``stored`` if provided, and otherwise cleaned from ``raw`` on the fly.
    Hot keys are always sampled from the raw table to avoid parsing.
    """

    def __init__(self, raw: EntityTables, stored: EntityTables | None = None):
        self.raw: EntityTables = cache(raw)
        self.hot = cache(self._hot_keys)
        self._is_stored = stored is not None
        self._clean = cache(stored or (lambda entity: entity.clean(self.raw(entity))))

    def __call__(self, entity: Entity) -> DataFrame:
        return self._clean(entity)

    def of_returned_orders(self, entity: Entity) -> DataFrame:
        """Return clean order or line rows for returned orders, filtering before any parsing."""
        df = self(entity) if self._is_stored else self.raw(entity)
        returned_order_ids = self(RETURNS).select("order_id").distinct()
        df = skew_join(
            df, returned_order_ids, "order_id", "left_semi", hot=self.hot(entity)
        )
        return df if self._is_stored else entity.clean(df)

    def where(self, entity: Entity, condition: Column) -> "CleanTables":
        """Return a copy with the clean table for ``entity`` filtered by ``condition``."""
        filtered = self(entity).filter(condition)
        return CleanTables(self.raw, lambda e: filtered if e is entity else self(e))

    def _hot_keys(self, entity: Entity) -> HotKeys:
        raw, key = self.raw(entity), entity.key
        return HotKeys(
            raw.withColumn(key, entity.fields[key]) if key in entity.fields else raw
        )
