from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from quipuline.plans.bank.transfers import post_transfers_serially
from quipuline.sources import scratch
from quipuline.sources.layout import DateRange, Layout, month, yearly_partitions
from quipuline.sources.outputs import OutputFolder
from quipuline.sources.schemas import COLUMNS
from quipuline.sources.tables import read_branches, read_table
from tests.support import accounts, to_multiset, stopped_at_publication, to_arrow


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_declared_schemas_match_sample_files(spark, small_dir):
    for table in COLUMNS:
        assert (
            read_table(spark, small_dir, table).dtypes
            == spark.read.parquet(f"{small_dir}/{table}.parquet").dtypes
        )


def test_read_branches_unions_tables_with_overlapping_ids(spark, tmp_path):
    for branch in ("Lima", "Cusco"):
        (tmp_path / branch).mkdir()
        branch_accounts = to_arrow(
            "cuentas", accounts(**{f"{branch}-1": 10})
        ).drop_columns("sucursal")
        pq.write_table(branch_accounts, tmp_path / branch / "cuentas.parquet")
    result_df = read_branches(
        spark,
        {branch: str(tmp_path / branch) for branch in ("Lima", "Cusco")},
        "cuentas",
    )
    assert to_multiset(
        result_df.select("sucursal", "id", "numero_cuenta")
    ) == to_multiset([("Lima", 1, "Lima-1"), ("Cusco", 1, "Cusco-1")])


def test_publication_commits_tables_atomically(spark, out):
    with OutputFolder(spark, out).publish() as publication:
        publication.replace("a", spark.range(2))
        publication.append("b", publication.read("a").filter("id = 1"))
        assert ids(publication.read("b")) == [1]
        assert OutputFolder(spark, out).names == []
    assert OutputFolder(spark, out).names == ["a", "b"]


def test_failed_write_aborts_publication_and_keeps_previous_version(spark, out):
    folder = OutputFolder(spark, out)
    folder.save("a", spark.range(1))
    with pytest.raises(Exception, match="broken"), folder.publish() as publication:
        publication.replace("a", spark.range(5))
        publication.append("b", spark.range(1).filter(raise_error("broken").isNull()))
    for reader in (folder, OutputFolder(spark, out)):
        assert (reader.names, ids(reader.read("a"))) == (["a"], [0])


def test_rows_from_interrupted_append_are_never_visible(spark, out):
    with stopped_at_publication(), OutputFolder(spark, out).publish() as publication:
        publication.append("a", spark.range(3))
    for _ in range(2):
        with OutputFolder(spark, out).publish() as publication:
            publication.append_new("a", spark.range(3), ["id"])
    assert ids(OutputFolder(spark, out).read("a")) == [0, 1, 2]


def test_latest_version_is_resolved_and_older_versions_stay_readable(spark, out):
    for size in range(1, 7):
        OutputFolder(spark, out).save("a", spark.range(size))
        assert OutputFolder(spark, out).version == size
    assert ids(OutputFolder(spark, out, version=2).read("a")) == [0, 1]


def test_commit_from_stale_writer_is_rejected(spark, out):
    first_writer = OutputFolder(spark, out)
    stale_writer = OutputFolder(spark, out)
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("a", spark.range(2))
    assert ids(OutputFolder(spark, out).read("a")) == [0]


def test_rows_with_rejection_reason_are_quarantined(spark, out):
    folder = OutputFolder(spark, out)
    with folder.publish() as publication:
        publication.append(
            "a",
            spark.range(3).withColumn("motivo", when(col("id") == 1, "odd")),
            quarantine=True,
        )
    assert to_multiset(folder.read("a")) == to_multiset([(0,), (2,)])
    assert to_multiset(folder.read("a_cuarentena")) == to_multiset([(1, "odd")])


def test_scratch_tables_use_shared_folder_and_cleanup_skips_other_tables(spark, out):
    scratch_df = scratch.materialize(spark.range(3))
    published_df = OutputFolder(spark, out).save("a", spark.range(3))
    scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    assert scratch_file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)

    scratch.drop_scratch_tables(scratch_df, published_df)
    assert not scratch_file.exists()
    assert ids(published_df) == [0, 1, 2]


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        scoped_file = Path(urlparse(scratch.materialize(outer_df).inputFiles()[0]).path)
    assert not scoped_file.exists()
    assert ids(outer_df) == [0, 1, 2]


def test_job_cleans_up_scratch_after_publishing(spark, odd_dir, out):
    scratch_dir = Path(urlparse(scratch.new_scratch_path(spark, "probe")).path).parent
    paths_before = set(scratch_dir.iterdir())
    assert post_transfers_serially(spark, odd_dir, out).count()
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark_stub)


def test_layout_rejects_overlapping_ranges_and_unsafe_partition_names():
    with pytest.raises(ValueError, match="overlaps"):
        Layout("day", [*yearly_partitions("t", 2023, 2024), month("t", 2024, 12)])
    with pytest.raises(ValueError, match="partition name"):
        DateRange("../up", date(2024, 1, 1), date(2025, 1, 1))


def test_layout_serialization_round_trip():
    layout = Layout(
        "day",
        (*yearly_partitions("t", 2023, 2024), month("t", 2025, 12)),
        "key",
        8,
        ("a", "b"),
    )
    assert layout.ranges[-1] == DateRange(
        "t_2025_12", date(2025, 12, 1), date(2026, 1, 1)
    )
    assert Layout.from_note(layout.to_note()) == layout
