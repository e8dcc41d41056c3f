"""Tests that compare report output with hand-calculated results."""

from datetime import date

import pytest

from celltally.plans.statements import build_monthly_statements, write_statements
from celltally.reports.network.capacity import find_busiest_hours
from celltally.reports.network.dropped_calls import compute_redial_rates
from celltally.reports.sketches.audience import (
    estimate_rolling_audience,
    store_daily_sketches,
)
from celltally.reports.subscribers.callbacks import attribute_callbacks
from celltally.reports.subscribers.cloning import detect_impossible_travel
from tests.builders import naive_utc, make_dataframe, stored
from tests.compare import assert_rows_equal


def history(spark, *rows):
    return make_dataframe(spark, "cdr_history", rows)


def test_statement_bills_each_record_once_in_its_utc_month(spark):
    call = stored(naive_utc("00:00"), duration=60, cost=0.5)
    history_df = history(
        spark,
        call,
        call,
        stored(naive_utc("10:00"), duration=-5, cost=float("nan")),
        stored(naive_utc("11:00"), "sms", bytes=7, cost=0.25),
        stored(naive_utc("12:00"), "data", bytes=2048, duration=9),
        stored(naive_utc("13:00"), "mms", cost=9.0),
        stored(
            naive_utc("23:59:59.999999", "2019-01-31"), "data", "B", bytes=-1, cost=-1.0
        ),
    )
    subscribers = [
        {"subscribernumber": "A", "subscribername": name}
        for name in ("al", "Zoe", None)
    ]
    expected = [
        ("A", date(2019, 2, 1), "Zoe", 2, 1, 1, 60, 2048, 0.75, 2),
        ("B", date(2019, 1, 1), None, 0, 0, 1, 0, 0, -1.0, 0),
    ]
    assert_rows_equal(
        build_monthly_statements(
            history_df, make_dataframe(spark, "subscribers", subscribers)
        ),
        expected,
    )


def test_late_record_does_not_implicitly_overwrite_its_month(spark, tmp_path):
    january = [
        stored(naive_utc("00:00", "2019-01-15"), caller=number) for number in "ABC"
    ]
    empty_subscribers_df = make_dataframe(spark, "subscribers")
    table_path = str(tmp_path / "statements")
    write_statements(history(spark, *january[:2]), empty_subscribers_df, table_path)
    february_and_late_df = history(spark, stored(naive_utc("00:00")), january[2])
    with pytest.raises(ValueError, match="name the months"):
        write_statements(february_and_late_df, empty_subscribers_df, table_path)
    result_df = write_statements(
        february_and_late_df, empty_subscribers_df, table_path, [date(2019, 2, 9)]
    )
    assert_rows_equal(
        result_df.selectExpr("fromnumber", "month(month_start)"),
        [("A", 1), ("B", 1), ("A", 2)],
    )


def test_late_visits_are_merged_into_daily_sketch(spark, tmp_path):
    sites_df = make_dataframe(spark, "websites", [{"uri": "x"}, {"uri": "y"}])
    for visits in (["Ax", "Bx", "Ay"], ["Bx", "Cx"]):
        history_df = history(
            spark,
            *(
                stored(naive_utc("00:00"), "data", number, uri=site)
                for number, site in visits
            ),
        )
        sketches_df = store_daily_sketches(
            history_df, sites_df, str(tmp_path / "sketches")
        )
    assert_rows_equal(
        estimate_rolling_audience(sketches_df).select("uri", "day_visitors"),
        [("x", 3), ("y", 1)],
    )


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(spark):
    # One degree of longitude at the equator is 111.19 km, which takes 445 seconds at 900 km/h.
    longitudes = {"T1": 0.0, "near": 0.4, "far": 1.0}
    towers_df = make_dataframe(
        spark,
        "towers",
        [
            {"towerid": t, "latitude": 0.0, "longitude": lon}
            for t, lon in longitudes.items()
        ],
    )
    route = [
        ("00:00", "near"),
        ("00:00:01", "T1"),
        ("00:03", "unlisted"),
        ("00:07:25", "far"),
        ("00:14:50", "T1"),
    ]
    flagged_df = detect_impossible_travel(
        history(
            spark, *(stored(naive_utc(time), towerid=tower) for time, tower in route)
        ),
        towers_df,
    )
    result_df = flagged_df.selectExpr(
        "previous_towerid", "towerid", "round(distance_km, 1)", "gap_seconds"
    )
    assert_rows_equal(result_df, [("T1", "far", 111.2, 444.0)])


def test_busy_hour_splits_calls_across_hours_and_breaks_ties_by_earliest(spark):
    calls = [
        ("23:30:00", "2019-01-31", 5400),
        ("05:00:00.9", "2019-02-01", 3600),
        ("09:00:00", "2019-02-01", 86_401),
    ]
    history_df = history(
        spark,
        *(
            stored(naive_utc(time, day), duration=seconds)
            for time, day, seconds in calls
        ),
    )
    expected = [
        ("T1", date(2019, 1, 31), naive_utc("23:00", "2019-01-31"), 1800, 0.5, 1800),
        ("T1", date(2019, 2, 1), naive_utc("00:00"), 3600, 1.0, 7200),
    ]
    assert_rows_equal(find_busiest_hours(history_df), expected)


def test_redial_is_next_call_to_same_number_within_one_minute_of_call_end(spark):
    calls = [
        ("00:00", "B", 30),
        ("00:01:30", "B", 10),
        ("00:02", "C", 5),
        ("00:02:41", "B", 100),
        ("00:03", "B", 0),
    ]
    history_df = history(
        spark,
        *(
            stored(naive_utc(time), tonumber=callee, duration=seconds)
            for time, callee, seconds in calls
        ),
    )
    assert_rows_equal(compute_redial_rates(history_df), [("T1", 4, 1, 0.25)])


def test_callback_is_attributed_once_and_only_within_one_hour_after_missed_call(spark):
    missed_calls = [("00:00", "B"), ("00:10", "B"), ("00:00", "C")]
    callbacks = [
        ("01:10:00", "B", 2.0),
        ("01:10:01", "B", 4.0),
        ("00:00", "C", 8.0),
        ("00:30", "D", 16.0),
    ]
    history_df = history(
        spark,
        *(
            stored(naive_utc(time), tonumber=callee, duration=0)
            for time, callee in missed_calls
        ),
        *(
            stored(naive_utc(time), caller=caller, tonumber="A", duration=9, cost=cost)
            for time, caller, cost in callbacks
        ),
    )
    assert_rows_equal(attribute_callbacks(history_df), [("A", 3, 2, 1, 2.0)])
