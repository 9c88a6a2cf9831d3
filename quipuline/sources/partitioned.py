"""Loading, partition pruning and partition maintenance for tables partitioned by a ``Layout``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from quipuline.functions.text import format_size
from quipuline.sources.clustering import bloom_filter_options, cluster_by_columns
from quipuline.sources.layout import (
    BUCKET_COLUMN,
    PARTITION_COLUMN,
    DateRange,
    Layout,
    within,
)
from quipuline.sources.outputs import (
    REASON_COLUMN,
    OutputFolder,
    Publication,
    quarantine_table_name,
)

NO_PARTITION = "SIN_PARTICION"
# Placeholder partition name for quarantined rows.
QUARANTINE = "cuarentena"


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table in an output folder. Its layout is published with it, so empty partitions are tracked."""

    folder: OutputFolder
    name: str

    @property
    def facts(self) -> dict:
        """Metadata that jobs have recorded about the table's history."""
        return self.folder.notes.get(self._facts_note, {})

    @property
    def exists(self) -> bool:
        return self._layout_note in self.folder.notes

    @property
    def layout(self) -> Layout:
        if not self.exists:
            raise KeyError(f"{self.folder.path} has no partitioned table {self.name}")
        return Layout.from_note(self.folder.notes[self._layout_note])

    def layout_or(self, default: Layout) -> Layout:
        return self.layout if self.exists else default

    @property
    def _layout_note(self) -> str:
        return f"layout of {self.name}"

    @property
    def _facts_note(self) -> str:
        return f"facts about {self.name}"

    def record(self, out: Publication, **metadata: object) -> None:
        out.notes[self._facts_note] = {
            **out.notes.get(self._facts_note, {}),
            **metadata,
        }

    def append(
        self, out: Publication, rows: DataFrame, layout: Layout, dealt: bool = False
    ) -> None:
        """Append rows, quarantining those that match no partition or have a non-null ``motivo``.

        Set ``dealt`` if the rows are already distributed across tasks. They are then written without a
        shuffle, so no file mixes rows from different tasks.
        """
        out.append(
            self.name,
            _repartition_for_write(rows, layout, dealt),
            **_write_options(layout),
        )
        out.notes[self._layout_note] = layout.to_note()

    def rebuild(self, out: Publication, rows: DataFrame, layout: Layout) -> None:
        """Overwrite the table and its quarantine with ``rows``, and reset its history metadata."""
        out.replace(
            self.name, _repartition_for_write(rows, layout), **_write_options(layout)
        )
        out.notes |= {self._layout_note: layout.to_note(), self._facts_note: {}}

    def replace_dates(
        self, out: Publication, rows: DataFrame, layout: Layout, start: date, end: date
    ) -> None:
        """Overwrite the date range ``[start, end)``, including quarantined rows, with the ``rows`` in that range."""
        in_range = within(layout.date_column, start, end)
        affected_ranges = layout.overlapping(start, end)
        rows = rows.filter(in_range)
        partly_covered = [
            r.name for r in affected_ranges if r.start < start or end < r.end
        ]
        if self.exists and partly_covered:
            retained_df = self.folder.read(self.name).filter(
                col(PARTITION_COLUMN).isin(partly_covered) & ~in_range
            )
            rows = rows.unionByName(retained_df.select(*rows.columns))
        if self.exists and not self.layout.covers(start, end):
            rows = rows.unionByName(
                self._take_quarantine(out).filter(~in_range), allowMissingColumns=True
            )
        out.drop_partitions(
            self.name, PARTITION_COLUMN, [r.name for r in affected_ranges]
        )
        self.append(out, rows, layout)
        self.record(out, only_streamed=False)

    def add_partition(self, partition: DateRange, source_df: DataFrame) -> bool:
        """Add a partition and load its rows from ``source_df``. Return False if it overlaps an existing one."""
        layout = self.layout
        if layout.overlapping(partition.start, partition.end):
            return False
        new_layout = layout.with_ranges([*layout.ranges, partition])
        with self.folder.publish() as out:
            self.replace_dates(
                out, source_df, new_layout, partition.start, partition.end
            )
        return True

    def missing(self, required_ranges: Iterable[DateRange]) -> list[DateRange]:
        """Return the required partitions that have not expired and do not overlap an existing one."""
        layout = self.layout
        expired_until = self.facts.get("expired_until", "")
        return [
            r
            for r in required_ranges
            if r.end.isoformat() > expired_until
            and not layout.overlapping(r.start, r.end)
        ]

    def change_partitions(
        self, add: Sequence[DateRange] = (), expire: Sequence[DateRange] = ()
    ) -> None:
        """Atomically backfill new partitions from the quarantine and drop expired ones, without rewriting others."""
        if not add and not expire:
            return
        layout = self.layout.with_ranges(
            [*(r for r in self.layout.ranges if r not in expire), *add]
        )
        expired_until = max(
            [self.facts.get("expired_until", ""), *(r.end.isoformat() for r in expire)]
        )
        with self.folder.publish() as out:
            out.drop_partitions(self.name, PARTITION_COLUMN, [r.name for r in expire])
            if add:
                self.append(out, self._take_quarantine(out), layout)
            out.notes[self._layout_note] = layout.to_note()
            self.record(out, expired_until=expired_until)

    def scan(
        self, start: date | None = None, end: date | None = None, key: object = None
    ) -> DataFrame:
        """Read the non-quarantined rows in ``[start, end)``, optionally filtered to one bucket key value.

        Spark prunes only on partition columns, so the dates and key are converted to partition filters.
        """
        layout = self.layout
        partition_names = [r.name for r in layout.overlapping(start, end)]
        df = self.folder.read(self.name).filter(
            col(PARTITION_COLUMN).isin(partition_names)
            & within(layout.date_column, start, end)
        )
        if key is None:
            return df
        if not layout.bucket_key:
            raise ValueError(f"{self.name} is not bucketed by a key")
        bucket = layout.bucket_of(lit(key).cast(df.schema[layout.bucket_key].dataType))
        return df.filter(
            (col(BUCKET_COLUMN) == bucket) & (col(layout.bucket_key) == key)
        )

    def all_rows(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Like ``scan``, but include quarantined rows in the date range."""
        quarantined_df = self.folder.read(quarantine_table_name(self.name)).filter(
            within(self.layout.date_column, start, end)
        )
        return self.scan(start, end).unionByName(
            quarantined_df.drop(REASON_COLUMN).withColumn(
                PARTITION_COLUMN, lit(QUARANTINE)
            )
        )

    def quarantined(self) -> DataFrame:
        return self.folder.read(quarantine_table_name(self.name)).drop(
            *self.layout.partition_columns
        )

    def _take_quarantine(self, out: Publication) -> DataFrame:
        """Truncate the quarantine table and return its rows for reprocessing."""
        out.empty(quarantine_table_name(self.name))
        return self.quarantined().withColumn(
            REASON_COLUMN, nullif(REASON_COLUMN, lit(NO_PARTITION))
        )

    def row_counts(self) -> DataFrame:
        """Return the row count (``registros``) of each non-empty partition."""
        return self.scan().groupBy(PARTITION_COLUMN).agg(count("*").alias("registros"))

    def storage_report(self, expected_df: DataFrame) -> DataFrame:
        """Report existence, row count, file count and size for each partition or bucket in ``expected_df``."""
        keys = expected_df.columns
        metric_columns = ["registros", "archivos", "bytes"]
        report_df = expected_df.join(self._stored_files(keys), keys, "left").fillna(
            0, metric_columns
        )
        return report_df.select(
            *keys,
            (col("registros") > 0).alias("existe"),
            *metric_columns,
            format_size(col("bytes")).alias("tamano"),
        ).orderBy(*keys)

    def _stored_files(self, keys: Sequence[str]) -> DataFrame:
        metadata_df = self.scan().select(
            *keys, "_metadata.file_path", "_metadata.file_size"
        )
        file_stats_df = metadata_df.groupBy(*metadata_df.columns).count()
        return file_stats_df.groupBy(*keys).agg(
            F.sum("count").alias("registros"),
            count("*").alias("archivos"),
            F.sum("file_size").alias("bytes"),
        )


def _repartition_for_write(
    rows: DataFrame, layout: Layout, dealt: bool = False
) -> DataFrame:
    """Add the partition and quarantine reason columns, and repartition for writing unless ``dealt`` is set.

    Rebalancing coalesces a small partition into one task and splits a large one by size, so the output
    file count depends on data volume rather than the number of input files.
    """
    existing_reason = col(REASON_COLUMN) if REASON_COLUMN in rows.columns else lit(None)
    routed_df = layout.route(rows).withColumn(
        REASON_COLUMN,
        coalesce(existing_reason, when(col(PARTITION_COLUMN).isNull(), NO_PARTITION)),
    )
    sort_columns = [*layout.partition_columns, *layout.cluster_by]
    if dealt:
        return (
            routed_df.sortWithinPartitions(*sort_columns)
            if layout.cluster_by
            else routed_df
        )
    return (
        cluster_by_columns(routed_df, sort_columns)
        if layout.cluster_by
        else routed_df.hint("rebalance", *sort_columns)
    )


def _write_options(layout: Layout) -> dict:
    bloom_options = bloom_filter_options(layout.bloom_filters)
    return {
        "partition_by": layout.partition_columns,
        "quarantine": True,
        **bloom_options,
    }
