"""Tests for the command-line interface."""

import pytest

from tests.support import day, make_export, make_traveler, rows, values
from tourledger import Store
from tourledger.cli import main
from tourledger.jobs import JOBS


@pytest.fixture
def source(spark, store_of):
    return store_of(
        client_accounts=[{"client_name": "Owls"}],
        travelers=[make_traveler("Ana", "Fam")],
        air_bookings=[{"departure_date": day(50)}],
        export_records=make_export("clients", "name,type", "Kites,band", "Larks,choir"),
    )


def test_report_accepts_parameters_and_writes_result(spark, source, output):
    assert (
        main(
            [
                "upcoming_bookings",
                source,
                "--today",
                "2025-07-20",
                "--days",
                "1",
                "--result",
                output,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output), "client_name", "service_date") == [
        ("Owls", day(50))
    ]


def test_sql_runs_against_views(source, capsys):
    assert main(["sql", source, "SELECT full_name FROM travelers"]) == 0
    assert "FAM/ANA" in capsys.readouterr().out


def test_rejected_input_and_failed_steps_return_nonzero_exit_code(spark, source):
    assert main(["load_clients", source, "--strict", "--output", source]) == 1
    assert (
        main(
            [
                "migrate_all_exports",
                source,
                "--strict",
                "--kinds",
                "clients",
                "--output",
                source,
            ]
        )
        == 1
    )
    assert main(["load_clients", source, "--output", source]) == 0
    assert values(Store(spark, source)["client_accounts"], "client_name") == [
        "Kites",
        "Owls",
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
