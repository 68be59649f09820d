"""Reading export trees: odd headers and names, on files made up for these tests."""

import pytest

from pulsegrid.operators.clean import ValidationError, add_time_columns
from pulsegrid.plans import exports

HEADER = "timezone,unixTimestampInMs,isoDate,deviceType"


def ingested(spark, files, out):
    table = spark.createDataFrame(files, "path string, content string")
    return exports.ingest_files(spark, table, str(out))


def test_known_columns_are_always_there_and_names_may_differ_by_case(spark, tmp_path):
    files = [("b/P/garmin-x/1.csv", f"{HEADER},bbi,BBI,Spo2,note,note\nUTC,1,x,d,800,801,97,a,b\n"),
             ("b/P/garmin-x/2.csv", f"{HEADER},batch_folder,\nUTC,2,x,d,mine,lost\n")]
    raw = ingested(spark, files, tmp_path / "out")
    known = ["participant_id", "participant_folder", "batch_folder", "data_type", "source_file", "source_path", "timezone", "unixTimestampInMs", "isoDate",
             "deviceType", "bbi", "beatsPerMinute", "stressLevel", "steps", "totalSteps", "zeroCrossingCount", "spo2", "sampleFlag"]
    assert raw.columns == [*known, "BBI_2", "Spo2_2", "batch_folder_2", "note"]
    assert dict(raw.dtypes)["spo2"] == dict(raw.dtypes)["BBI_2"] == "string"
    rows = {r.unixTimestampInMs: r for r in raw.collect()}
    assert tuple(rows[1][-6:]) == (None, None, "801", "97", None, "a") and rows[1].bbi == 800.0
    assert rows[2].batch_folder == "b" and rows[2].batch_folder_2 == "mine" and rows[2].note is None


def test_no_files_give_an_empty_table(spark, tmp_path):
    raw = ingested(spark, [("b/P/garmin-x/none.csv", "")], tmp_path / "out")
    assert raw.count() == 0 and raw.columns[-1] == "sampleFlag"


def test_tables_by_type_match_the_ingest(spark, tmp_path):
    files = [("b/P/garmin-x-1/1.csv", f"{HEADER},bbi,Bbi\nEurope/Oslo,1710000000000,x,d,800,9\nUTC,1710000000000,x,d,801,9\nUTC,never,x,d,5,9\n"),
             ("b/P/garmin-x.1/2.csv", f"{HEADER},steps\nMars,1710000000000,x,d,7\n"), ("b/P/garmin-x/3.csv", "nothing")]
    table = spark.createDataFrame(files, "path string, content string")
    got = exports.ingest_by_type(spark, table, str(tmp_path / "out"))
    want = add_time_columns(spark, ingested(spark, files, tmp_path / "whole"))
    assert got.columns == [*want.columns[:19], "type_key", *want.columns[19:]] and got.columns[18] == "Bbi_2"
    assert sorted(map(str, got.drop("type_key").collect())) == sorted(map(str, want.collect())) and got.count() == 3
    # Types with the same key share its folder.
    assert [x.name for x in (tmp_path / "out" / "clean_by_type").iterdir() if x.is_dir()] == ["type_key=garmin_x_1"]
    assert len(list((tmp_path / "out").iterdir())) == 1


@pytest.mark.parametrize("text", ["nothing", f"{HEADER}\nUTC,never,x,d\n"])
def test_unusable_exports_leave_the_earlier_tables(spark, tmp_path, text):
    run = lambda text: exports.ingest_by_type(spark, spark.createDataFrame([("b/P/garmin-x/1.csv", text)], "path string, content string"), str(tmp_path))
    for time in (1, 2):
        run(f"{HEADER}\nUTC,{time},x,d\n")
    with pytest.raises(ValidationError):
        run(text)
    assert [r.unixTimestampInMs for r in spark.read.parquet(f"{tmp_path}/clean_by_type").collect()] == [2]


@pytest.fixture()
def folder(tmp_path):
    """An export folder with odd but valid names, and files that aren't data."""
    names = ["b 1/P%41/garmin-x/a.csv", "b 1/PA/garmin-x/_a.csv", "b 1/A +é/garmin-x/.a.Csv", "_b/PA/garmin-x/a%20b+c.csv"]
    others = ["b 1/PA/garmin-x.csv", "b 1/PA/survey/a.csv", "b 1/PA/garmin-x/deep/a.csv", "b 1/PA/garmin-x/a.txt", "a.csv"]
    for k, name in enumerate(names + others):
        path = tmp_path / "ro ot%20" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{HEADER}\nUTC,{k},x,d\n")
    return str(tmp_path / "ro ot%20"), names


def test_folders_keep_their_names(spark, folder, tmp_path):
    root, names = folder
    raw = exports.export_folder_ingest(spark, root, str(tmp_path / "out"))
    assert sorted(r.source_path for r in raw.collect()) == sorted(names)
    assert {r.participant_id for r in raw.collect()} == {"P%41", "PA", "A +é"}


def test_a_folder_gives_what_its_table_gives(spark, folder, tmp_path):
    root, names = folder
    from pathlib import Path
    table = [(str(p.relative_to(root)), p.read_text()) for p in Path(root).rglob("*") if p.is_file()]
    want = ingested(spark, table, tmp_path / "table")
    got = exports.export_folder_ingest(spark, root, str(tmp_path / "folder"))
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
