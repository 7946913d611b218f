"""Tests for the error bounds and exactness guarantees of sketch-based estimates."""

from datetime import date
from math import ceil

import pytest

from fallow.plans import estimates, estimates_sql
from tests.helpers import (
    at,
    list_files,
    create_dataframe,
    collect_sorted_rows,
    fetch_sql_rows,
)


def assert_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing a last-column error of max(5%, 2), or max(15%, 5) in 2% of rows."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        (abs(approx_row[-1] - exact_row[-1]), exact_row[-1])
        for approx_row, exact_row in zip(estimated, exact)
    ]
    assert all(
        error <= max(0.15 * expected, 5) and (expected or not error)
        for error, expected in errors
    )
    assert sum(error > max(0.05 * expected, 2) for error, expected in errors) <= ceil(
        len(errors) / 50
    )


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_service_users_within_tolerance(spark, folder):
    exact = fetch_sql_rows(folder, estimates_sql.EXACT_SERVICE_USERS)
    assert_close(
        collect_sorted_rows(estimates.approx_service_users(spark, folder)), exact
    )


def test_approx_rolling_users_within_tolerance(spark, folder):
    exact = fetch_sql_rows(folder, estimates_sql.EXACT_ROLLING_USERS)
    assert_close(
        collect_sorted_rows(estimates.approx_rolling_users(spark, folder)), exact
    )


def test_approx_rolling_users_adds_new_month_incrementally(spark, tmp_path):
    def load_batch(day: str, user_ids: range) -> list[tuple]:
        logins = create_dataframe(
            spark, "logins", [("a", at(day), None, user_id) for user_id in user_ids]
        )
        return collect_sorted_rows(
            estimates.approx_rolling_users(spark, {"logins": logins}, out_dir=tmp_path)
        )

    load_batch("2024-05-31", range(10))
    assert load_batch("2024-06-01", range(5, 20)) == [
        ("a", date(2024, 5, 1), 1, 10),
        ("a", date(2024, 6, 1), 2, 20),
    ]


def test_unused_screen_has_no_false_positives_and_high_recall(spark, folder):
    unused = fetch_sql_rows(folder, estimates_sql.EXACT_UNUSED)
    reported = collect_sorted_rows(estimates.approx_unused_screen(spark, folder))
    assert set(reported) <= set(unused)
    assert len(reported) >= 0.99 * len(unused)


def test_stored_bloom_filter_uses_under_three_bytes_per_name(spark, tmp_path):
    logins = spark.range(500_000).selectExpr(
        "'urn:' || id AS entity_name", "TIMESTAMP_NTZ '2024-01-01' AS login_at"
    )
    estimates.write_name_bloom_filter(logins, tmp_path)
    assert sum(path.stat().st_size for path in list_files(tmp_path)) < 3 * 500_000
