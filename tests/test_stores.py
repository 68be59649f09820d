"""What an update of a stored table writes; all rows are made up for these tests."""

from pulsegrid.sources.tables import SAMPLE_SCHEMA
from pulsegrid.streaming.samples import start_sample_upserts, stored_samples


def test_an_update_leaves_other_participants_alone(spark, tmp_path):
    derived = ("hourly_steps", "minute_wear", "daily_adherence")
    fields = [x.split() for x in SAMPLE_SCHEMA.split(", ")]

    def arrive(person, kind, measure, batch):
        values = {"participant_id": person, "batch_folder": batch, "data_type": kind, "source_file": "f"}
        spark.range(3).selectExpr(*(f"CAST({repr(values[n]) if n in values else {'line_no': 'id', 'unixTimestampInMs': 'id * 60000', measure: '800 + id'}.get(n, 'NULL')} AS {t}) AS {n}"
                                    for n, t in fields)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_sample_upserts(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint", derived).awaitTermination()
        return {file for t in ("samples", *derived) for file in (tmp_path / "out" / t).rglob("part-*.parquet")}

    arrive("007", "garmin-device-bbi", "bbi", "b")
    before = arrive("007", "garmin-device-step", "steps", "b")
    after = arrive("8e1", "garmin-device-bbi", "bbi", "b")
    assert len(before) == 4 and before < after
    arrive("007", "garmin-device-bbi", "bbi", "a")
    rows = stored_samples(spark, f"{tmp_path}/out/samples").groupBy("participant_id", "data_type", "batch_folder").count().collect()
    assert sorted(map(tuple, rows)) == [("007", "garmin-device-bbi", "a", 3), ("007", "garmin-device-step", "b", 3), ("8e1", "garmin-device-bbi", "b", 3)]
