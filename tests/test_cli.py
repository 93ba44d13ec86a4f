"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import shutil

import pytest

from bylines.cli import main
from bylines.plans.refresh import SWITCHABLE_TASKS
from bylines.sources.raw import source_path
from tests.support.comparison import assert_same_rows


@pytest.fixture
def run(tiny, warehouse):
    return lambda *args: main(
        [*args, "--data", tiny.data_dir, "--output", warehouse.root]
    )


@pytest.mark.parametrize("name", ["article_dates", "select_member_articles"])
def test_query_writes_table_with_same_name(run, tiny, warehouse, name):
    assert run("query", name) == 0
    assert_same_rows(warehouse.table(name).read(), tiny.table(name))


def test_load_commands_write_expected_row_counts(run, tiny, warehouse, capsys):
    assert run("validate") == run("months", "2023-03") == run("merge") == 0
    assert "2023-03-01" in capsys.readouterr().out
    row_counts = [
        warehouse.table(t).read().count()
        for t in ("flattened_articles", "current_records")
    ]
    assert row_counts == [
        tiny.table(t).num_rows for t in ("replace_index_month", "article_dates")
    ]


def test_sql_command_reads_tables_without_duplicates(
    spark, run, tiny, warehouse, capsys
):
    assert run("months", "2023-03") == run("months", "2023-03") == 0
    assert (
        run("query", "merge_article_deliveries")
        == run("query", "stream_monthly_intake")
        == 0
    )
    assert main(["tables", "--output", warehouse.root]) == 0
    assert "flattened_articles" in capsys.readouterr().out

    assert (
        main(
            ["sql", "SELECT count(*) FROM current_records", "--output", warehouse.root]
        )
        == 0
    )
    assert f" {tiny.table('article_dates').num_rows}|" in capsys.readouterr().out
    assert (
        spark.table("flattened_articles").count()
        == tiny.table("replace_index_month").num_rows
    )
    assert_same_rows(spark.table("monthly_intake"), tiny.table("stream_monthly_intake"))


def test_control_file_must_list_every_task(run, warehouse, tmp_path):
    control_file = tmp_path / "control.csv"
    first, *others = (task.__name__ for task in SWITCHABLE_TASKS)
    control_file.write_text(f"task,switch\n{first},TRUE\n")
    assert run("switched", "--control", str(control_file)) == 1

    control_file.write_text(
        control_file.read_text() + "".join(f"{task},\n" for task in others)
    )
    assert run("switched", "--control", str(control_file)) == 0
    assert [task for task in (first, *others) if warehouse.table(task).exists()] == [
        first
    ]


def test_stream_reads_files_from_landing_directory(run, tiny, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(source_path(tiny.data_dir, "article_vectors"), landing_dir)
    assert run("stream", "research-areas", "--arrivals", str(landing_dir)) == 0
    actual = warehouse.table("arriving_research_areas").read()
    assert_same_rows(actual, tiny.table("stream_research_area"))


def test_harvest_rejects_remote_registry_option(run, capsys):
    with pytest.raises(SystemExit):
        run("harvest", "--registry", "https://registry.example")
    assert "unrecognized arguments: --registry" in capsys.readouterr().err
