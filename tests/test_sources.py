"""Tests for table sources, CSV outputs, the upsert table and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortmap.errors import IncompleteOutputError, SettingsError, SourceError
from cohortmap.frames import collect_bounded, create_small_dataframe
from cohortmap.plans import database
from cohortmap.sources import workspace
from cohortmap.sources.clinical import REQUIRED_COLUMNS, ClinicalSource
from cohortmap.sources.csv_tables import read_csv, write_csv
from cohortmap.sources.files import exists
from cohortmap.sources.upsert_table import UpsertTable
from tests.support import clinic
from tests.support.compare import rows


def test_folder_and_namespace_inventories_match_and_exclude_staging_tables(
    spark, awkward_tables, tmp_path
):
    persons = awkward_tables["person"]
    folder = clinic.write_database(tmp_path, person=persons)
    for name in ("stg_person", "stgxperson"):
        clinic.write_rows(tmp_path / f"{name}.parquet", "person", persons)
    (tmp_path / "notes").mkdir()
    for path in ("README.txt", "notes/plan.txt"):
        (tmp_path / path).write_text("not a table")
    spark.sql("CREATE DATABASE inventory_test")
    for path in tmp_path.glob("*.parquet"):
        spark.catalog.createTable(f"inventory_test.{path.stem}", str(path))

    inventory = rows(database.source_inventory(spark, folder))
    assert [name for name, _, _ in inventory] == sorted(
        [*REQUIRED_COLUMNS, "cohort_definition", "stgxperson"]
    )
    assert {("person", len(persons), 6), ("concept_ancestor", 0, 2)} < set(inventory)
    assert rows(database.source_inventory(spark, "inventory_test")) == inventory


def test_inventory_lists_unreadable_table_with_null_counts(spark, tmp_path):
    folder = clinic.write_database(tmp_path)
    # Simulate a truncated Parquet file.
    (tmp_path / "note.parquet").write_bytes(b"PAR1")
    assert ("note", None, None) in rows(database.source_inventory(spark, folder))


def test_source_validation_reports_all_missing_tables_and_columns(spark):
    source = ClinicalSource.of(
        spark,
        {
            "person": create_small_dataframe(
                spark, [], "PERSON_ID int, race_concept_id int"
            )
        },
    )
    with pytest.raises(
        SourceError,
        match="lacks the columns year_of_birth, gender_concept_id, ethn.*measurement is",
    ):
        source.check()


def test_csv_round_trip_preserves_values_and_nulls(spark, tmp_path):
    columns = {"id": "bigint", "amount": "double", "vacant": "bigint", "word": "string"}
    records = [
        (1, None, None, None),
        (2, 1e-300, None, ""),
        (2**62 + 1, 0.1 + 0.2, None, ' "a",\\ é '),
    ]
    write_csv(
        create_small_dataframe(
            spark, records, ", ".join(map(" ".join, columns.items()))
        ),
        str(tmp_path),
    )
    assert rows(read_csv(spark, str(tmp_path), columns)) == records
    assert read_csv(spark, str(tmp_path)).dtypes[:2] == [
        ("id", "bigint"),
        ("amount", "double"),
    ]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), dict(reversed(columns.items()))).collect()


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    for num_rows in (3, 2):
        write_csv(spark.range(num_rows), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path))) == [(0,), (1,)]
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("someone's own file")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(SettingsError, match="not an earlier output"):
            write_csv(spark.range(1), str(path))
    assert unrelated_file.exists()


class TestUpsertTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), ["id"], full_copy_every=3)

    @staticmethod
    def put(
        table: UpsertTable,
        update_no: int,
        records: list[tuple],
        keys: list[int] | None = None,
    ) -> None:
        keys_df = keys and create_small_dataframe(
            table.spark, [(key,) for key in keys], "id int"
        )
        table.upsert(
            create_small_dataframe(table.spark, records, "id int, word string"),
            update_no,
            keys_df,
        )

    def test_upsert_replaces_or_deletes_all_rows_for_a_key(self, table):
        self.put(table, 0, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
        self.put(table, 1, [(1, "e"), (4, None)], keys=[1, 2])
        assert rows(table.read()) == [(1, "e"), (3, "d"), (4, None)]
        assert rows(table.read(before=1)) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]

    def test_rewrite_drops_previous_rows_and_stale_updates_are_rejected(self, table):
        self.put(table, 0, [(1, "a"), (2, "b")])
        table.rewrite(table.read().filter("id = 2"))
        assert rows(table.read()) == [(2, "b")]
        with pytest.raises(SettingsError, match="already at update 1"):
            self.put(table, 0, [(3, "c")])

    def test_read_ignores_incomplete_update(self, table, tmp_path):
        with pytest.raises(IncompleteOutputError):
            table.read()
        self.put(table, 0, [(1, "a")])
        incomplete_dir = tmp_path / "update_no=1" / "scope=changes"
        incomplete_dir.mkdir(parents=True)
        # Simulate a truncated part file.
        (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
        assert rows(table.read()) == [(1, "a")]

    def test_read_starts_from_latest_snapshot_even_if_its_update_is_replayed(
        self, table
    ):
        for update_no in (0, 1, 2, 2, 3):
            self.put(table, update_no, [(update_no, "own"), (9, f"from {update_no}")])
        assert rows(table.read()) == [
            *((key, "own") for key in range(4)),
            (9, "from 3"),
        ]
        assert {Path(path).parts[-3] for path in table.read().inputFiles()} == {
            "update_no=2",
            "update_no=3",
        }


def test_materialize_writes_to_checkpoint_dir(spark):
    [path, *_] = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_short_lived_copies_deletes_only_files_created_in_its_scope(spark):
    [persistent_path] = workspace.materialize(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    with workspace.short_lived_copies(spark):
        [temp_path] = workspace.materialize(
            spark.range(1, numPartitions=1)
        ).inputFiles()
    assert exists(spark, persistent_path) and not exists(spark, temp_path)


def test_shared_folder_has_no_local_fallback_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SourceError, match="more than 2 levels"):
        collect_bounded(spark.range(3), 2, "levels")
