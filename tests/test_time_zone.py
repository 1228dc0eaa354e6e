"""Results are in UTC whatever the session time zone."""

from canopy.plans import frames, ingest, summary, wide
from tests.compare import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hours_and_dates_do_not_follow_the_session_zone(spark, tmp_path):
    folder = data_dir("odd")
    jobs = [wide.fill_rates_by_hour_job, summary.hourly_summary_rollup_job, frames.window_summary_job,
            frames.event_time_window_summary_job]
    utc = [_rows(job(spark, folder)) for job in jobs]
    backfill_utc = _rows(ingest.backfill_decoded_partitioned_job(spark, folder, str(tmp_path / "a"))
                         .select("seq", "processed_at", "arrival_date", "arrival_hour"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [_rows(job(spark, folder)) for job in jobs]
        backfill_other = _rows(ingest.backfill_decoded_partitioned_job(spark, folder, str(tmp_path / "b"))
                               .select("seq", "processed_at", "arrival_date", "arrival_hour"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
    assert backfill_other == backfill_utc
