"""Persisted access history aggregates, used to assess how typical an event is for its account.

The tables are bucketed by their keys, which all start with ``user_id``. A lookup shuffles only the
distinct keys of the incoming batch, so network cost does not grow with the history, and a hot
account on either side does not overload a single task.
"""

from pyspark.sql import DataFrame

from logwarden.functions.sql import alias_expressions
from logwarden.operators.skew import Lookup
from logwarden.sources.buckets import BucketedTable
from logwarden.sources.store import Store, map_concurrently, materialise

# Table name -> (grouping keys, aggregate expressions).
_TABLE_SPECS = {
    "account_totals": (("user_id",), {"account_events": "count(*)"}),
    "account_resources": (
        ("user_id", "resource"),
        {
            "resource_events": "count(*)",
            "resource_exports": "sum(is_export)",
            "resource_last_seen": "max(timestamp)",
        },
    ),
    "account_addresses": (
        ("user_id", "source_ip"),
        {
            "address_events": "count(*)",
            "address_failures": "sum(is_failure)",
            "address_last_seen": "max(timestamp)",
        },
    ),
}

HISTORY_COLUMNS = tuple(
    name for _, aggregates in _TABLE_SPECS.values() for name in aggregates
)


class AccountHistory:
    """Activity aggregates for each account: overall, per resource and per source IP."""

    def __init__(self, store: Store):
        self._spark = store.spark
        self.tables = {
            name: BucketedTable(store, name, spec[0])
            for name, spec in _TABLE_SPECS.items()
        }

    def exists(self) -> bool:
        return all(table.exists() for table in self.tables.values())

    def store(self, log: DataFrame) -> None:
        """Overwrite the history with aggregates of a standardised log, excluding null keys."""

        def write_aggregates(name: str) -> None:
            keys, aggregates = _TABLE_SPECS[name]
            self.tables[name].write(
                log.dropna(subset=keys)
                .groupBy(*keys)
                .agg(*alias_expressions(**aggregates))
            )

        map_concurrently(self._spark, write_aggregates, _TABLE_SPECS)

    def look_up(self, events: DataFrame) -> DataFrame:
        """Enrich materialized events with ``HISTORY_COLUMNS``. Counts are 0 for unmatched keys."""

        def build_lookup(table: BucketedTable) -> Lookup:
            return Lookup(materialise(table.matching(events)), table.keys)

        enriched = events
        for lookup in map_concurrently(self._spark, build_lookup, self.tables.values()):
            enriched = lookup.attach(enriched)
        return enriched.fillna(0, HISTORY_COLUMNS)
