"""Test repair, erasure and serving of a persisted star schema. All patient IDs are synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    NOW,
    append_parquet_file,
    init_gold_tables,
    as_tuples,
    assert_fixed_columns,
    assert_same_rows,
    make_event,
)
from wardflow.plans import star_repair, warehouse
from wardflow.plans.star import DEPARTMENTS, PATIENTS, STAR_SCHEMAS, Star
from wardflow.queries import QUERIES, dataset
from wardflow.schemas import BRONZE_EVENTS, PAYLOAD_COLUMN
from wardflow.sources.table_folder import TableFolder

ERASED = "abcdef12-0000-4000-8000-00000000000a"
OTHER = "abcdef12-0000-4000-8000-00000000000b"


def test_fact_integrity_repair_matches_expected_output(spark, data_dir):
    repaired_df = QUERIES["fact_integrity_repair"](spark, data_dir)
    assert_fixed_columns(
        repaired_df, data_dir, "fact_integrity_repair", "patient_sk", "department_sk"
    )


def test_repair_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    original_star = dataset.load_star(spark, awkward_dir)
    first_run = init_gold_tables(spark, awkward_dir, tmp_path, *STAR_SCHEMAS)
    unknown_member_keys = star_repair.repair_facts(first_run)
    for name, key in zip((PATIENTS, DEPARTMENTS), unknown_member_keys):
        assert_same_rows(
            first_run.read(name).filter(f"surrogate_key <> {key}"),
            original_star.table(name),
        )
    joined_df = Star(first_run.read).joined().select("fact_record_id")
    removed_df = first_run.read(star_repair.REMOVED_FACTS).select("fact_record_id")
    assert_same_rows(
        joined_df.union(removed_df), original_star.facts.select("fact_record_id")
    )

    second_run = TableFolder(spark, str(tmp_path))
    assert star_repair.repair_facts(second_run) == unknown_member_keys
    for name in (*STAR_SCHEMAS, star_repair.REMOVED_FACTS):
        assert_same_rows(second_run.read(name), first_run.read(name))


def test_views_expose_refreshes_atomically_to_other_sessions(
    spark, tmp_path, monkeypatch
):
    def run_refresh(*rows: dict) -> None:
        silver_path = append_parquet_file(tmp_path / "silver", list(rows))
        warehouse.refresh_warehouse(
            spark, silver_path, f"{tmp_path}/gold", "served", "orc", NOW
        )

    def read_view() -> list[tuple]:
        return as_tuples(
            reader.sql("SELECT * FROM served.vw_healthcare_avg_treatment_duration")
        )

    reader = spark.newSession()
    run_refresh(make_event(1, "a", 0, 10))
    assert read_view() == [("ICU", "Female", 10.0)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "_switch_version", lambda *_: 1 / 0)
        run_refresh(make_event(2, "a", 20, 50, gender="Male"))
    assert read_view() == [("ICU", "Female", 10.0)]
    run_refresh()
    assert read_view() == [("ICU", "Male", 30.0)]
    assert [reader.table(f"served.{name}").count() for name in STAR_SCHEMAS] == [
        2,
        1,
        1,
    ]
    assert Star.from_gold(spark, f"{tmp_path}/gold", version=1).joined().count() == 1
    assert all(
        list(Path(tmp_path, "gold", name).rglob("*.orc")) for name in STAR_SCHEMAS
    )
