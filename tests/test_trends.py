import datetime as dt

import pytest

from freshet.operators import trends as ops
from freshet.plans import trends
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(trends.freshness_trend, trends.FRESHNESS_TREND_SQL),
                                     (trends.forecast_releases, trends.FORECAST_RELEASES_SQL),
                                     (trends.publication_delays, trends.PUBLICATION_DELAYS_SQL),
                                     (trends.download_outages, trends.DOWNLOAD_OUTAGES_SQL)],
                         ids=["freshness", "releases", "delays", "outages"])
def test_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), duck_connection(tables), sql)


def test_labels_change_with_age_and_news(spark):
    # Runs made up for the test: "a" ages, then gets news; "b" has an unreadable date; "c" comes late and without one.
    runs = [("2024-01-10", "a", " 2023-12 "), ("2024-01-10", "b", "2023-Q4"), ("2024-02-10", "a", ""), ("2024-07-10", "c", None),
            ("2025-01-10", "a", "not_possible"), ("2025-01-17", "a", "2025-01-31"), ("2025-01-17", "c", "2023")]
    history = spark.createDataFrame([(f"r{d}", dt.date.fromisoformat(d), i, t) for d, i, t in runs + runs[:2]],
                                    "run_id string, run_date date, dataset_id string, last_obs_date string")
    got = {(str(r.run_date), r.staleness_label): r.datasets for r in ops.freshness_trend(history).collect()}
    assert got == {("2024-01-10", "Fresh"): 1, ("2024-01-10", "No Date"): 1, ("2024-02-10", "Recent"): 1,
                   ("2024-02-10", "No Date"): 1, ("2024-07-10", "Stale"): 1, ("2024-07-10", "No Date"): 2,
                   ("2025-01-10", "Very Stale"): 1, ("2025-01-10", "No Date"): 2, ("2025-01-17", "Fresh"): 1,
                   ("2025-01-17", "Very Stale"): 1, ("2025-01-17", "No Date"): 1}


def test_half_a_day_is_rounded_up(spark):
    days = ["2024-01-01", "2024-01-11", " 2024-01-22", "2024-01-22", "2024", "2024-02-30", "1899-12-31"]
    rows = [(dt.date(2024, 3, 1), "a", d) for d in days] + [(dt.date(2024, 1, 1), "b", d) for d in days[:2]]
    history = spark.createDataFrame(rows, "run_date date, dataset_id string, last_refresh_date string")
    got = [tuple(r) for r in ops.forecast_releases(history).collect()]
    assert got == [("a", 3, dt.date(2024, 1, 22), 10.5, dt.date(2024, 2, 2), 28)]


def test_delays_count_new_periods_only(spark):
    # Runs made up for the test: "a" moves on twice and falls back once, "b" never moves, "c" has no address.
    runs = [("2024-01-10", "a", "2022", "http://www.x.example/1"), ("2024-02-10", "a", "2023", ""), ("2024-03-10", "a", "2022", None),
            ("2024-04-10", "a", "2024-05", None), ("2024-01-10", "b", "2023", "http://x.example"), ("2024-02-10", "b", "2023", None),
            ("2024-01-10", "c", "2021", ""), ("2024-01-11", "c", "2024-01-01", "")]
    history = spark.createDataFrame([(f"r{d}", dt.date.fromisoformat(d), *rest) for d, *rest in runs + runs[:3]],
                                    "run_id string, run_date date, dataset_id string, last_obs_date string, source_url string")
    got = {tuple(r) for r in ops.publication_delays(history).collect()}
    assert got == {("x.example", 1, 2, -5.0, 41), (None, 1, 1, 10.0, 10)}


def test_outages_end_with_a_success(spark):
    # Downloads made up for the test; the second run of January 10 succeeds at its second try.
    runs = [("2024-01-03", "1", "a", "FAILED", "gone"), ("2024-01-10", "1", "a", "failed", "slow"), ("2024-01-10", "1", "a", "failed", "gone"),
            ("2024-01-10", "2", "a", "failed", "slow"), ("2024-01-10", "2", "a", "Success", ""), ("2024-01-17", "1", "a", "failed", None),
            ("2024-01-24", "1", "b", "success", "")]
    history = spark.createDataFrame([(dt.date.fromisoformat(d), *rest) for d, *rest in runs],
                                    "run_date date, run_id string, dataset_id string, download_status string, failure_code string")
    day = [dt.date(2024, 1, d) for d in range(1, 32)]
    got = {tuple(r) for r in ops.download_outages(history).collect()}
    assert got == {("a", day[2], "1", day[9], 2, day[9], 7, "gone,slow"), ("a", day[16], "1", day[16], 1, None, 7, "")}
