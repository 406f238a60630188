"""End-to-end CLI tests, from ingesting archived messages to querying the SQL views."""

import json

import pytest

from tests.support import assert_same_rows
from wardflow import cli
from wardflow.plans.recovery import RECOVERED_EVENTS
from wardflow.plans.star import Star
from wardflow.queries import QUERIES
from wardflow.sources.table_folder import TableFolder

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture(scope="module")
def wardflow(spark):
    """Yield a function that runs a CLI command in the test SparkSession."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda name: spark)
        yield lambda command, *extra_args: cli.main([*command.split(), *extra_args])


@pytest.fixture(scope="module")
def root(wardflow, awkward_dir, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("layers")
    archive = f"{awkward_dir}/topic_messages.parquet"
    wardflow(f"run --archive {archive} --root {root_dir} --now 2024-01-29")
    return root_dir


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_runs_on_ingested_tables(wardflow, root, tmp_path, name):
    source = root / ("bronze" if "payload" in name else "silver")
    wardflow(
        f"stream {name} --source {source} --target {tmp_path}/out --checkpoint {tmp_path}/c"
    )
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_quarantine_rerun_replaces_previous_output(spark, wardflow, root, tmp_path):
    for _ in range(2):
        wardflow(f"quarantine --bronze {root}/bronze --target {tmp_path}")
    first = TableFolder(spark, str(tmp_path), version=2)
    second = TableFolder(spark, str(tmp_path))
    assert not second.read(RECOVERED_EVENTS).isEmpty()
    assert_same_rows(second.read(RECOVERED_EVENTS), first.read(RECOVERED_EVENTS))


def test_erased_layers_can_be_merged_repaired_and_served(
    spark, wardflow, root, tmp_path
):
    layer_args = " ".join(
        f"--{layer} {root}/{layer}" for layer in ("bronze", "silver", "gold")
    )
    wardflow(f"erase --requests {root}/silver {layer_args} --target {tmp_path}")
    wardflow(f"merge-facts --silver {tmp_path} --gold {tmp_path} --now 2024-01-29")
    wardflow(f"repair --gold {tmp_path}")
    wardflow(f"serve --gold {tmp_path} --schema mended")
    (view_total,) = (
        spark.table("mended.vw_healthcare_patient_volume_trend").groupBy().sum().first()
    )
    assert view_total == Star.from_gold(spark, str(tmp_path)).facts.count() > 0


def test_named_queries_are_listed_and_accept_now_override(
    spark, wardflow, awkward_dir, tmp_path, capsys
):
    wardflow("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    output = f"{tmp_path}/result"
    wardflow(
        f"query fact_dimension_lookup --data {awkward_dir} --now 2030-01-01 --output {output}"
    )
    admitted_flags = (
        spark.read.parquet(output).select("is_currently_admitted").distinct()
    )
    assert_same_rows(admitted_flags, [(False,)])
