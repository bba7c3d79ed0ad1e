from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wardledger.jobs.extracts import date_batch_row_counts, extract_by_date_batch
from wardledger.periods import Period, resolve_period


@pytest.mark.parametrize(
    ("strategy", "run_day", "start", "end"),
    [
        ("today_only", "2025-03-09", "2025-03-09", "2025-03-09"),
        ("month_to_date", "2025-03-09", "2025-03-01", "2025-03-09"),
        ("previous_month", "2024-03-31", "2024-02-01", "2024-02-29"),
        ("previous_month", "2025-01-01", "2024-12-01", "2024-12-31"),
        (None, "2025-03-09", "2025-03-01", "2025-03-09"),
        ("weekly", "2025-03-09", "2025-03-09", "2025-03-09"),
    ],
)
def test_resolve_period_for_each_strategy(strategy, run_day, start, end):
    assert (
        str(resolve_period(strategy, date.fromisoformat(run_day)))
        == f"{start} to {end}"
    )


@given(
    st.dates(date(2020, 1, 1), date(2030, 1, 1)),
    st.integers(-3, 70),
    st.integers(1, 40),
)
def test_batches_cover_each_day_once(start, length, batch_days):
    period = Period(start, start + timedelta(days=length - 1))
    batches = period.batches(batch_days)
    days = [
        batch.start + timedelta(days=offset)
        for batch in batches
        for offset in range(batch.days)
    ]
    assert days == [start + timedelta(days=offset) for offset in range(length)]
    assert all(batch.days == batch_days for batch in batches[:-1])


def test_zero_batch_days_raises_value_error(spark, hospital):
    for job in (date_batch_row_counts, extract_by_date_batch):
        with pytest.raises(ValueError, match="batch_days"):
            job(spark, hospital(), batch_days=0)


def test_start_after_end_returns_no_rows(spark, odd_folder):
    reversed_period = Period(date(2025, 12, 31), date(2025, 1, 1))
    for job in (date_batch_row_counts, extract_by_date_batch):
        assert job(spark, odd_folder, period=reversed_period).isEmpty()


def test_timestamps_around_midnight_are_assigned_to_correct_batch(spark, hospital):
    timestamps = [
        "2024-12-31 23:59:59.999999",
        "2025-01-05 23:59:59.999999",
        "2025-01-06",
        "2025-01-12 23:59:59",
        "2025-01-13",
    ]
    source = hospital(service_lines=[{"performed_at": ts} for ts in timestamps])
    rows = extract_by_date_batch(
        spark, source, period=Period(date(2025, 1, 1), date(2025, 1, 12))
    ).collect()
    assert sorted((row.batch_start.day, row.batch_end.day) for row in rows) == [
        (1, 5),
        (6, 10),
        (11, 12),
    ]
