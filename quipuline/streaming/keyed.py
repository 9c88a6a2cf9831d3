"""Merge-on-read upserts whose cost scales with the number of changes rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from quipuline.operators.relational import top_n_per_group, join_null_safe
from quipuline.sources.outputs import Publication, OutputSnapshot

WRITES_BEFORE_COMPACTION = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended with a version, and reads return the latest row per key.

    Periodic compaction bounds the read cost. The oldest write, the base snapshot, is rewritten only
    once the changes have at least as many rows as it does, which bounds write amplification.
    """

    name: str
    key: Sequence[str]

    def read(self, tables: OutputSnapshot, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``only``, whose columns must be a subset of the key."""
        df = tables.read(self.name)
        if only is not None:
            df = join_null_safe(df, only, only.columns, "left_semi")
        if len(tables.writes(self.name)) > 1:
            df = self._newest(df)
        return df.filter(~col("_removed")).drop("_version", "_removed")

    def upsert(
        self, out: Publication, changed: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the ``changed`` rows and delete the keys in ``removed``. A key may appear at most once across both.

        Returns the changed rows read back from storage, so callers need not recompute them.
        """
        changes_df = changed.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        out.append(
            self.name,
            changes_df.withColumn("_version", lit(out.version).cast("bigint")),
        )
        upserted_df = (
            out.written(self.name).filter(~col("_removed")).select(*changed.columns)
        )
        if len(out.writes(self.name)) >= WRITES_BEFORE_COMPACTION:
            self._compact(out)
        return upserted_df

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self.key, [desc("_version")], 1, "_age").drop("_age")

    def _compact(self, out: Publication) -> None:
        base_write, *delta_writes = out.writes(self.name)
        snapshot_df = out.read(self.name, without_writes=delta_writes)
        changes_df = out.read(self.name, without_writes=[base_write])
        if changes_df.count() >= snapshot_df.count():
            out.replace(
                self.name, self._newest(out.read(self.name)).filter(~col("_removed"))
            )
        else:
            out.drop_partitions(self.name, "write", delta_writes)
            out.append(self.name, self._newest(changes_df))
