"""Persisted sketches that answer membership and cardinality queries without scanning the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.operators.dedup import deduplicate_deliveries, with_id_key
from logweir.operators.sketches import (
    BLOOM_FILTER_SCHEMA,
    bloom_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from logweir.reports.contents import daily_key_sketches, key_cardinality
from logweir.schemas import BINARY, DATE, LONG, STRING, build_schema
from logweir.sources.table import Table

DAILY_KEY_SKETCH = build_schema(
    source_key=STRING, n_rows=LONG, sketch=BINARY, insert_date=DATE
)


class StoredIdFilter(Table):
    """A Bloom filter of the stored ids, using about two bytes per id."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BLOOM_FILTER_SCHEMA)

    def rebuild(self, logs: DataFrame) -> "StoredIdFilter":
        base = self.latest()
        n_blocks = bloom_block_count(logs.count())
        self.rewrite(
            build_bloom_filter(with_id_key(logs), "id_key", n_blocks),
            base,
            replacing=base,
            notes={"blocks": n_blocks},
        )
        return self

    def screen(self, records: DataFrame) -> DataFrame:
        """Probe the filter and return a `messages` count and a `maybe_stored` flag for each id.

        If `maybe_stored` is false, the id was definitely not in the store when the filter was built.
        """
        version = self.latest()
        if "blocks" not in version.notes:
            raise ValueError(f"no filter has been built at {self.path}")
        id_counts = (
            deduplicate_deliveries(with_id_key(records), "id_key")
            .groupBy("id_key")
            .agg(F.count("*").alias("messages"))
        )
        return probe_bloom_filter(
            id_counts,
            "id_key",
            self.read(version),
            version.notes["blocks"],
            "maybe_stored",
        )


class KeySketches(Table):
    """Cardinality sketches of the tenant keys, one per source and insert date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DAILY_KEY_SKETCH, ["insert_date"])

    def update(self, logs: DataFrame) -> "KeySketches":
        """Overwrite the sketches for the insert dates in `logs`, which must contain all rows for those dates."""
        with self.stage(daily_key_sketches(logs), "rewrite") as staged:
            dates = [folder.rpartition("=")[2] for folder in staged.folders]
            self.commit_on_latest(staged, replacing=self.latest().select(dates))
        return self

    def cardinality(self) -> DataFrame:
        return key_cardinality(self.read())
