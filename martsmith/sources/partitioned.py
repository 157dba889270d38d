"""A keyed table in partitions, of which a merge rewrites only those that it touches.

Each write puts whole partitions into a folder of its own. A small table, written last, says which
folder holds each partition now. Readers therefore see either the state before a merge or the one
after it, and a stopped merge leaves the table as it was.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsmith.operators.incremental import assert_unique_keys, merge_upsert
from martsmith.sources.store import TableStore, list_dir, new_run_dir

_PART = "in_partition"


class PartitionedTable:
    """The table `name` of a store, partitioned by a text that `partition` gives for each row.

    There should be far fewer partitions than rows: their list is read by the driver.
    """

    def __init__(self, store: TableStore, name: str, partition: Column):
        self.store, self.spark, self.name = store, store.spark, name
        self.partition = F.coalesce(partition.cast("string"), F.lit("none"))

    def _state(self) -> tuple[StructType, dict[str, str]] | None:
        """Columns, and the folder of each partition; None if the table was never written."""
        listed = self.store.read(f"{self.name}_partitions")
        if listed is None:
            return None
        rows = listed.collect()
        schema = next(r["place"] for r in rows if r["part"] is None)
        return StructType.fromJson(json.loads(schema)), {r["part"]: r["place"] for r in rows if r["part"] is not None}

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        """All rows, or None if the table was never written."""
        state = self._state()
        return None if state is None else self._scan(state[0], list(state[1].values()))

    def _put(self, rows: DataFrame, others: dict[str, str]) -> DataFrame:
        """Write these rows' partitions, then put them in force beside the `others`."""
        path = new_run_dir(self.spark, self.name)
        rows.withColumn(_PART, self.partition).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        written = {name.split("=", 1)[1]: f"{path}/{name}" for name in list_dir(self.spark, path) if name.startswith(f"{_PART}=")}
        places = [(None, rows.schema.json()), *sorted((others | written).items())]
        self.store.write(self.spark.createDataFrame(places, "part string, place string").coalesce(1), f"{self.name}_partitions")
        return self.read()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table."""
        return self._put(rows, {})

    def put_partitions(self, rows: DataFrame) -> DataFrame:
        """Write the partitions of these rows whole, and leave all others as they are."""
        state = self._state()
        return self._put(rows, {} if state is None else state[1])

    def delete(self, gone: DataFrame, keys: str | Sequence[str]) -> DataFrame:
        """Delete the rows whose key is in `gone`; only their partitions are rewritten."""
        return self.merge(self.read().limit(0), keys, gone)

    def merge(self, batch: DataFrame, keys: str | Sequence[str], gone: DataFrame | None = None) -> DataFrame:
        """Replace rows whose key is in `batch`, add its other rows, and delete those whose key is in `gone`.

        The batch is computed once. Partitions are rewritten if they take one of its rows or hold one
        of the keys so far, and drop out if they are left empty. If no row changes, nothing is written.
        """
        schema, folders = self._state()
        keys = [keys] if isinstance(keys, str) else list(keys)
        batch = self.store.write(batch, f"{self.name}_batch")
        changed = batch.select(*keys)
        if gone is not None:
            gone = self.store.write(gone.select(*keys).distinct(), f"{self.name}_gone")
            changed = changed.unionByName(gone)
        if changed.isEmpty():
            return self.read()
        assert_unique_keys(batch, keys)
        held = self._scan(schema, list(folders.values())).withColumn(_PART, self.partition).join(changed, keys, "left_semi").select(_PART)
        touched = {r[0] for r in held.unionByName(batch.select(self.partition.alias(_PART))).distinct().collect()}
        if not touched:
            return self.read()
        before = self._scan(schema, [path for part, path in folders.items() if part in touched])
        if gone is not None:
            before = before.join(gone, keys, "left_anti").select(*schema.names)
        return self._put(merge_upsert(before, batch, keys, validate=False), {p: f for p, f in folders.items() if p not in touched})
