from pathlib import Path

import pytest

from tests import odd_rows
from tests.brute_force import feeds
from tests.support import assert_same_rows, time_at, collect_tuples
from wayside.plans.traffic import imports
from wayside.sources import paths
from wayside.sources.landing import LandingFolder
from wayside.sources.tables import read_table


def write_folder(folder, files):
    folder.mkdir()
    for file in files:
        (folder / file["file_name"]).write_bytes(file["content"].encode())
    return str(folder)


def test_ignores_byte_order_mark(spark, data_folder, tmp_path):
    files = [
        {
            "file_id": 1,
            "drop_id": 1,
            "file_name": "roads.csv",
            "content": '\ufeff"segment"\nN1\n',
        }
    ]
    for data_dir in (
        data_folder(landing_files=files),
        write_folder(tmp_path / "drop", files),
    ):
        assert collect_tuples(
            imports.load_roads(spark, data_dir).select("segment_id")
        ) == [("N1",)]


def test_loads_min_and_max_timestamps(spark, data_folder):
    content = "h\nS,0001-01-01T00:00:00+02:00,,,,,\nS,9999-12-31T23:59:59-02:00,,,,,\n"
    files = [
        {
            "file_id": 1,
            "drop_id": 1,
            "file_name": "historical_speeds.csv",
            "content": content,
        }
    ]
    assert (
        imports.load_historical_speeds(spark, data_folder(landing_files=files)).count()
        == 2
    )


def test_raises_on_missing_data_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.load_all_feeds(spark, str(tmp_path / "nowhere"))


def test_reads_files_on_disk_across_input_splits(spark, tmp_path, target, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = [file for file in odd_rows.landing_files() if file["drop_id"] == 0]

    load_results_df = imports.load_all_feeds(
        spark, write_folder(tmp_path / "drop [1]", files), target
    )

    assert_same_rows(
        load_results_df, feeds.load_all_feeds(files, dict.fromkeys(feeds.FEEDS, []))
    )
    for table in feeds.FEEDS:
        assert_same_rows(read_table(spark, target, table), feeds.load(files, table, []))


def test_error_report_for_files_on_disk_matches_brute_force(spark, tmp_path):
    files = {
        file["file_name"]: file
        for file in odd_rows.landing_files()
        if file["drop_id"] in (2, 5, 8, 9, 10, 11)
    }
    report_df = imports.feed_fault_report(
        spark, write_folder(tmp_path / "drop", files.values())
    )
    assert_same_rows(
        report_df.drop("file_id"),
        [row[1:] for row in feeds.build_error_report(list(files.values()))],
    )


@pytest.mark.parametrize(
    ("first", "last"),
    [('A 12" pipe', 'A 9" pipe'), ('"open', '"open again'), ('"open', "plain")],
)
def test_unbalanced_quotes_in_file_on_disk_do_not_merge_lines(
    spark, tmp_path, first, last
):
    # The malformed records are synthetic test data.
    content = "\r\n".join(["segment", first, *(f"S{i}" for i in range(2000)), last, ""])
    folder = write_folder(
        tmp_path / "drop", [{"file_name": "roads.csv", "content": content}]
    )
    records_df = LandingFolder(spark, folder).csv_records("roads.csv")
    assert_same_rows(
        records_df.select("record_no", "record"), [(0, "segment"), (1, first)]
    )
    assert_same_rows(
        imports.feed_fault_report(spark, folder), [(0, 0, "", "roads", "shape", None)]
    )


def test_preserves_multiline_quoted_fields_in_file_on_disk(spark, tmp_path):
    records = ["a,b", '"one\r\n\n""two"",\n","three\nfour"', "plain,", '"\n",""']
    folder = write_folder(
        tmp_path / "drop", [{"file_name": "roads.csv", "content": "\r\n".join(records)}]
    )
    actual = LandingFolder(spark, folder).csv_records("roads.csv")
    assert_same_rows(actual.select("record_no", "record"), list(enumerate(records)))


def test_lists_file_names_with_special_characters(spark, tmp_path):
    names = [" a b+c%20.csv", "[1]{2}", "line\nbreak", "straße.obj"]
    folder = write_folder(
        tmp_path / "drop", [{"file_name": name, "content": ""} for name in names]
    )
    assert paths.list_names(spark, folder) == names
    assert paths.list_names(spark, write_folder(tmp_path / "empty", [])) == []
    assert paths.list_names(spark, str(tmp_path / "nowhere")) == []
