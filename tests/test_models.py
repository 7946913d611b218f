"""Tests for model label correctness, accuracy on held-out data, and temporal data leakage."""

from collections import defaultdict
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fallow.models.classifier import load_model
from fallow.models.dormancy_risk import dormancy_risk_model, risk_features
from fallow.models.duplicates import duplicate_service_matching
from fallow.models.notice_response import notice_response_model
from fallow.models.rhythms import usage_rhythm_clusters
from fallow.plans.candidates_sql import (
    ACTIVE_SINCE,
    LOGINS_BEFORE_RUN,
    IS_RECENT,
    SCOPED_ENTITIES,
)
from fallow.policy import DISPLAY_NAME_KEY, ENDPOINT_KEY
from fallow.sources.storage import read_published
from fallow.sources.tables import Tables
from tests.helpers import (
    at,
    create_dataframe,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

RISK_OUTCOMES_SQL = f"""
SELECT entity_id, max(login_at) FILTER (login_at < {ACTIVE_SINCE}) AS last_login_at, count(*) FILTER ({IS_RECENT}) = 0
FROM ({SCOPED_ENTITIES}) JOIN logins USING (entity_name)
GROUP BY 1 HAVING last_login_at >= {ACTIVE_SINCE} - INTERVAL 180 DAY
"""

RESPONSE_OUTCOMES_SQL = """
SELECT entity_id, deadline, IF(deadline < DATE '2024-06-01', 'train', 'test'),
       EXISTS (FROM logins l WHERE l.entity_name = e.entity_name AND login_at > sent_at AND login_at < deadline),
       recipient_mode
FROM sent_notices JOIN entities e USING (entity_id)
WHERE deadline <= DATE '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY entity_id, deadline ORDER BY sent_at, message_id) = 1
"""

LOGIN_HOURS_SQL = f"""
SELECT entity_name, list(hour(login_at)) FROM {LOGINS_BEFORE_RUN}
WHERE entity_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
"""


def area_under_roc(labels, scores) -> float:
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_risk_model_rows_and_labels_match_sql(spark, any_dir):
    rows = collect_sorted_rows(dormancy_risk_model(spark, any_dir))
    assert [row[:3] for row in rows] == fetch_sql_rows(any_dir, RISK_OUTCOMES_SQL)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_risk_model_beats_recency_and_constant_baselines_on_holdout(
    spark, large_sample_dir, tmp_path
):
    _, last_logins, labels, risks = zip(
        *collect_sorted_rows(
            dormancy_risk_model(spark, large_sample_dir, out_dir=tmp_path)
        )
    )
    auc = area_under_roc(labels, risks)
    mse = np.mean((np.array(risks) - labels) ** 2)
    assert auc > 1 - area_under_roc(labels, last_logins)
    assert mse < np.var(labels)

    metrics = read_published(spark, tmp_path / "dormancy_risk", "quality").first()
    assert (metrics.area_under_roc, metrics.mean_squared_error) == pytest.approx(
        (auc, mse), abs=0.002
    )
    assert load_model(spark, tmp_path / "dormancy_risk").numFeatures == len(
        risk_features()
    )


def test_risk_model_has_no_target_leakage(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    truncated_tables = tables.replacing(
        logins=tables.logins.where("login_at < TIMESTAMP_NTZ '2024-01-03'")
    )
    full_risks, truncated_risks = (
        dict(
            collect_sorted_rows(dormancy_risk_model(spark, source), "entity_id", "risk")
        )
        for source in (tables, truncated_tables)
    )
    assert truncated_risks == pytest.approx(full_risks, abs=1e-9)


def test_response_model_rows_and_labels_match_sql(spark, any_dir):
    rows = collect_sorted_rows(notice_response_model(spark, any_dir))
    assert [row[:4] for row in rows] == [
        row[:4] for row in fetch_sql_rows(any_dir, RESPONSE_OUTCOMES_SQL)
    ]
    assert all(0 <= row[4] <= 1 for row in rows)


def test_response_model_auc_meets_recipient_mode_baseline(spark, large_sample_dir):
    outcomes = fetch_sql_rows(large_sample_dir, RESPONSE_OUTCOMES_SQL)
    labels_by_mode = defaultdict(list)
    for _, _, split, responded, mode in outcomes:
        if split == "train":
            labels_by_mode[mode].append(responded)
    baseline = [
        np.mean(labels_by_mode[mode])
        for _, _, split, _, mode in outcomes
        if split == "test"
    ]
    *_, responded, probabilities = zip(
        *collect_sorted_rows(
            notice_response_model(spark, large_sample_dir).where("split = 'test'")
        )
    )
    assert (
        area_under_roc(responded, probabilities)
        >= area_under_roc(responded, baseline) - 0.02
    )


def test_response_model_has_no_target_leakage(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    cutoff = "TIMESTAMP_NTZ '2024-06-04'"
    tables = tables.replacing(
        sent_notices=tables.sent_notices.where(f"sent_at < {cutoff}")
    )
    truncated_tables = tables.replacing(
        logins=tables.logins.where(f"login_at < {cutoff}")
    )
    full_rows, truncated_rows = (
        collect_sorted_rows(notice_response_model(spark, source))
        for source in (tables, truncated_tables)
    )
    assert [row[3] for row in truncated_rows] != [row[3] for row in full_rows]
    assert [row[4] for row in truncated_rows] == pytest.approx(
        [row[4] for row in full_rows], abs=1e-9
    )


@pytest.mark.parametrize("fixture", ["large_sample_dir", "awkward_dir"])
def test_usage_clusters_converge_and_beat_peak_quarter_baseline(
    spark, request, tmp_path, fixture
):
    data_dir = request.getfixturevalue(fixture)
    names, hours = zip(*fetch_sql_rows(data_dir, LOGIN_HOURS_SQL))
    counts = np.array([np.bincount(row, minlength=24) for row in hours])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    actual_names, totals, clusters, distances = zip(
        *collect_sorted_rows(usage_rhythm_clusters(spark, data_dir, out_dir=tmp_path))
    )
    assert (actual_names, list(totals), set(clusters)) == (
        names,
        list(counts.sum(axis=1)),
        {0, 1, 2, 3},
    )

    centroids = np.array(
        [profiles[np.array(clusters) == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(squared_distances[range(len(names)), clusters])
    assert (squared_distances.min(axis=1) < np.array(distances) - 1e-12).sum() <= ceil(
        len(names) / 100
    )
    peak_quarters = counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert sum(distances) <= sum(
        profiles[peak_quarters == q].var(axis=0).sum() * sum(peak_quarters == q)
        for q in set(peak_quarters)
    )
    assert np.allclose(
        [
            row[1]
            for row in collect_sorted_rows(
                read_published(spark, tmp_path, "rhythm_centres")
            )
        ],
        centroids,
    )


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_usage_cluster_count_is_capped_by_distinct_profiles(spark, different):
    hours = [hour for hour in range(different) for _ in range(3)]
    rows = [
        (f"urn:{index}", at(f"2024-01-01 0{hour}:00"))
        for index, hour in enumerate(hours)
    ] * 20
    clusters = usage_rhythm_clusters(
        spark, {"logins": create_dataframe(spark, "logins", rows)}
    )
    assert clusters.select(F.count_distinct("cluster_id")).first()[0] == min(
        different, 4
    )


def test_duplicate_matching_finds_replacements_and_ignores_similar_services(
    spark, tmp_path
):
    # Fictional services as (name, endpoint, title, contact, user). Each inactive one is followed by an active one.
    services = [
        ("http://Wiki.a.example/sp/", None, None, None, 1),
        ("https://wiki.a.example/sp", None, None, None, 2),
        ("urn:old", "https://shop.b.example/acs", None, None, 3),
        ("urn:new", "https://shop.b.example/acs/", None, None, 4),
        ("https://test.rooms.c.example:8443/x", None, "Room Booking (beta)", None, 5),
        ("https://rooms-v2.c.example/y", None, "room booking II", None, 6),
        ("urn:d:1", None, "Büro Planner", " Ops@d.example", 7),
        ("urn:d:2", None, "BÜRO planner", "ops@d.example", 7),
        ("https://exams.e.example", "", "Test service", "ops@e.example", 8),
        ("https://library.e.example", "", "Test service", "ops@e.example", 8),
        (None, " ", None, None, None),
        ("https://f.example", " ", None, None, None),
    ]
    tables = defaultdict(list)
    for entity_id, (name, *values, user_id) in enumerate(services):
        tables["entities"].append((entity_id, 0, name, at("2022-01-01")))
        tables["revisions"].append((entity_id, 0, name, "saml20-sp", "testaccepted"))
        keys = (ENDPOINT_KEY, DISPLAY_NAME_KEY, "contacts:0:emailAddress")
        tables["entity_attributes"] += [
            (entity_id, 0, key, value) for key, value in zip(keys, values)
        ] * 2
        tables["logins"].append(
            (name, at("2024-06-01" if entity_id % 2 else "2023-01-01"), None, user_id)
        )
    matches = duplicate_service_matching(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(matches, "entity_id", "match_id", "evidence") == [
        (0, 1, "name"),
        (2, 3, "endpoint"),
        (4, 5, "host,title"),
        (6, 7, "title,contact,users"),
    ]
