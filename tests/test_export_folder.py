"""Tests for reading and writing folders of CSV files. Malformed records are synthetic."""

import csv
import random

import pytest

from tests.support import csv_line, make_export, records, rows, values
from tourledger import Store
from tourledger.plans.exports.inspection import export_folder_cells, route_export_folder
from tourledger.plans.migration.loader import QUARANTINE
from tourledger.plans.migration.loads import load_clients
from tourledger.sources.export_folder import (
    RoutedFolder,
    read_export_folder,
    write_export_folder,
)


@pytest.fixture
def folder_of(tmp_path):
    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "exports" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
        return tmp_path / "exports"

    return write_files


def texts(df):
    return [text for _, text in rows(df, "source_id", "record_text")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_record_order_across_input_splits(
    spark, configure, folder_of, line_end
):
    rng = random.Random(3)
    fragments = ["a", ",", '"', "\n", "\r\n", '\n"', "é🎸", "\n" * 40, "x\n" * 300]
    lines = [
        csv_line(
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)]
        )
        for _ in range(120)
    ]
    folder = folder_of({"air.csv": line_end.join(['a,"b\nb",c', *lines])})
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records_df = read_export_folder(spark, folder)
    assert texts(records_df) == lines
    assert rows(records_df.select("header_line").distinct()) == [('a,"b\nb",c',)]


@pytest.mark.parametrize("block_bytes", ["20", "1m"])
def test_resumes_at_first_unambiguous_record_after_malformed_quote(
    spark, configure, folder_of, block_bytes
):
    expected = [
        '1,a 5" nail',
        '2,"two\nlines"',
        '3,"cut off\n',
        "4,perhaps a record\n",
        '5,"quoted"',
        "",
        '6,"an unescaped\n',
        'inner "quote" and\n',
        "more,lines\n",
        'to the end"\n',
        "7,x",
        '8,"never closed\n',
        "9,x\n",
    ]
    content = "".join(text.removesuffix("\n") + "\n" for text in ["id,note", *expected])
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    assert texts(read_export_folder(spark, folder_of({"air.csv": content}))) == expected


def test_quoted_field_fragments_are_not_loaded_as_clients(
    spark, folder_of, store_of, output
):
    content = (
        'name,primary_contact\nBad,"cut off\nOwls,"Ann\nask for Bob\nafter five"\n'
    )
    folder = folder_of({"clients.csv": content + 'Worse,"cut\nask for Eve'})
    clients_df = load_clients(spark, store_of(), exports=folder, output=output)
    assert rows(clients_df, "client_name", "primary_contact") == [
        ("Owls", "Ann\nask for Bob\nafter five")
    ]
    assert Store(spark, output)[QUARANTINE].count() == 3


def test_reads_large_multiline_record_intact(spark, folder_of):
    note = "a,b\n" * 120_000
    folder = folder_of({"air.csv": f'note,name\n"{note}",Owls\n'})
    assert values(export_folder_cells(spark, folder), "cell_text") == ["Owls", note]


def test_routes_files_by_rule_and_opens_only_selected_kinds(
    spark, folder_of, store_of, caplog
):
    files = {
        "Bands (1).csv": "name\nOwls\nOwls\n",
        "bands.csv": "name\nKites\n",
        "Crew": "h",
    }
    # Flights.csv.gz is not valid gzip, so opening it would fail.
    folder = folder_of({**files, "Flights.csv.gz": "x", "BandsXcsv": "h\nv"})
    rules = {
        "Bands*.csv": "clients",
        "Flights*": "air",
        "*e*": "travelers",
        "Crew": "users",
    }
    routed_folder = RoutedFolder(folder, rules)
    assert rows(
        route_export_folder(
            spark, routed_folder, kinds=["clients", "travelers", "users"]
        )
    ) == [
        (None, "users", "missing", None),
        ("Bands (1).csv", "clients", "read", 2),
        ("BandsXcsv", None, "unassigned", None),
        ("Crew", "travelers", "read", 0),
        ("Flights.csv.gz", "air", "not_chosen", None),
        ("bands.csv", None, "unassigned", None),
    ]
    assert (
        values(load_clients(spark, store_of(), exports=routed_folder), "client_name")
        == ["Owls"] * 2
    )
    assert "2 files have no kind" in caplog.text
    assert read_export_folder(spark, routed_folder, ["users"]).isEmpty()


def test_infers_export_kind_from_folder_or_file_name(spark, folder_of):
    file_names = [
        "air/may 1+2.csv",
        "hotel_group-7.csv",
        "Crew List.csv",
        "airports.csv",
    ]
    folder = folder_of(
        {
            **dict.fromkeys(file_names, "h\nv\n"),
            "credits.csv": "only a header",
            "other.csv": "",
        }
    )
    records_df = read_export_folder(spark, folder)
    assert rows(records_df, "file_name", "export_kind") == [
        ("Crew List.csv", "unknown"),
        ("airports.csv", "unknown"),
        ("hotel_group-7.csv", "hotel_group"),
        ("may 1+2.csv", "air"),
    ]
    assert len({record["source_id"] for record in records(records_df)}) == 4


def test_cells_remain_strings_and_map_to_per_file_headers(spark, folder_of):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    files = {
        "a.csv": f'{bom}"code",note\n007,"say ""hi"",\\"\nNA, \n',
        "b.csv": 'note,code,note\nNa,"",x\n',
    }
    assert rows(export_folder_cells(spark, folder_of(files))) == [
        ("a.csv", "code", "007"),
        ("a.csv", "note", " "),
        ("a.csv", "note", 'say "hi",\\'),
        ("b.csv", "note", "Na"),
    ]


def test_write_read_round_trip_preserves_records(spark, store_of, output):
    export_records = [
        *make_export(
            "air", "a,b", "1,2", csv_line(["x\r\ny", '"'], csv.QUOTE_ALL), "1,2"
        ),
        *make_export("air", "b,a", "2,1"),
        *make_export("air", "a,b", "far,apart", source_id=5_000_000),
        *make_export("odd/kind", "a", "\\", file_name="_día 1/2+3%.csv"),
        *make_export("other", "a", "1", file_name=""),
        *make_export(
            "other", "a", "2", file_name="Бронирования_гостиниц_май" * 9 + ".csv"
        ),
    ]
    original_df = Store(spark, store_of(export_records=export_records))[
        "export_records"
    ]
    write_export_folder(original_df, output)
    columns = ("file_name", "export_kind", "header_line", "record_text")
    assert rows(read_export_folder(spark, output), *columns) == rows(
        original_df, *columns
    )
