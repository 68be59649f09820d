from pulsegrid.plans import sleep
from tests.compare import assert_same_rows


def test_labelling_writes_what_the_single_jobs_return(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", f"file://{tmp_path}/labels"
    minutes = sleep.sleep_wake_labelling(spark, root, out)
    assert_same_rows(minutes.select("participant_id", "minute", "state", "period_id"), ["participant_id", "minute", "state", "period_id"],
                     sleep.assign_periods(spark, root).select("participant_id", "minute", "state", "period_id").collect())
    for job in (sleep.period_summary, sleep.sleep_wake_periods, sleep.label_observations, sleep.period_signal_summary, sleep.daily_state_summary):
        want = job(spark, root)
        assert want.count() > 0
        assert_same_rows(spark.read.parquet(f"{out}/{job.__name__}"), want.columns, want.collect())
