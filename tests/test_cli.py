"""End-to-end CLI tests, from a bulk export to a published table."""

import pytest

from stockcast.cli import main
from stockcast.queries import get_builtin_queries
from stockcast.session import preferring
from stockcast.sources.jdbc import URL_OPTION, in_process_table
from tests import made_up
from tests.made_up import ANCHOR, make_csv_line, write_landing_file, make_reading
from tests.support import assert_matches_statement, column, load_database


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_from_bulk_export_to_serving_table(spark, run, warehouse, tmp_path):
    export_path = write_landing_file(
        tmp_path,
        "bulk.csv",
        make_csv_line("A"),
        make_csv_line("B", time="2024-03-31 09:00:00"),
        make_csv_line(time=""),
    )
    made_up.write_tables(
        tmp_path,
        stock_counts=[
            make_reading(1, "A", ANCHOR, 7.0),
            make_reading(2, "B", ANCHOR, 11.0),
        ],
    )
    counts_path = tmp_path / "stock_counts.parquet"
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("oos_floor = 10\nbias_clip = [0.5, 2]\n")

    assert run("status", warehouse.root)[0] == "invoice_lines absent"
    assert run("split", export_path, warehouse.landing) == ["days=2"]
    assert run("ingest", warehouse.root) == ["invoice_lines rows=2"]
    with in_process_table(spark) as serving_table, preferring(
        spark, {URL_OPTION: serving_table.url}
    ):
        output = run(
            "refresh", warehouse.root, "--counts", counts_path, "--as-of", "2024-04-01"
        )
        assert (output[0], output[-2]) == ("invoice_lines rows=2", "serving rows=2")
        assert (
            run("headlines", warehouse.root) == output[-1:]
            and "n_products=2 n_oos=0" in output[-1]
        )
        assert column(serving_table.read(), "is_oos") == {"A": False, "B": False}

        run(
            "rebuild",
            warehouse.root,
            "--counts",
            counts_path,
            "--settings",
            settings_path,
        )
        assert run("publish", warehouse.root) == [
            "serving_violations rows=0",
            "serving rows=2",
        ]
        assert column(serving_table.read(), "is_oos") == {"A": True, "B": False}

    assert "color_breakdown rows=3" in run("report", warehouse.root)
    assert any("out_of_stock|  0.5|" in line for line in run("health", warehouse.root))
    assert run("backfill", warehouse.root, counts_path, ANCHOR) == [
        "kpi_snapshots rows=2"
    ]
    assert run("reset-paths", warehouse.root, "derived") == [
        table.path for table in warehouse.derived
    ]
    assert run("status", warehouse.root)[-1] == "oos_kpis rows=2"


def test_publish_requires_jdbc_url(run, warehouse):
    with pytest.raises(SystemExit, match=URL_OPTION):
        run("publish", warehouse.root)


def test_queries_are_listed_and_run_by_name(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("queries")] == list(get_builtin_queries())
    run("query", "daily_revenue", awkward_dir, "--output", tmp_path / "result")
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/result"),
        load_database(awkward_dir),
        "daily_revenue",
    )


def test_split_accepts_custom_timestamp_format(run, tmp_path):
    export_path = write_landing_file(
        tmp_path,
        "bulk.csv",
        make_csv_line("A", time="3/9/2024 8:26"),
        make_csv_line("B", time="unknown"),
    )
    assert run(
        "split", export_path, tmp_path / "days", "--time-format", "M/d/yyyy H:mm"
    ) == ["days=1"]
    (output_path,) = tmp_path.glob("days/sale_date=2024-03-09/*.csv")
    assert output_path.read_text().splitlines()[1:] == [
        make_csv_line("A", time="2024-03-09 08:26:00")
    ]


def test_stream_processes_new_files_on_each_run(spark, run, tmp_path):
    for n_products, code in enumerate("AB", 1):
        counts_df = made_up.make_input_df(
            spark, "stock_counts", [make_reading(n_products, code, ANCHOR, 7.0)]
        )
        counts_df.write.mode("append").parquet(f"{tmp_path}/stock_counts.parquet")
        assert run("stream", "balances", tmp_path, tmp_path / "job") == [
            f"balances rows={n_products}"
        ]
