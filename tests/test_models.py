"""Model tests: examples against a brute-force reference, holdout accuracy and data leakage."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from editpulse.functions.times import DAY, HOUR
from editpulse.models import bots, continuation, forecast, rhythms
from editpulse.sources.tables import EDITS
from tests import brute_force
from tests.support import (
    BASE_TIMESTAMP,
    at,
    collect_dicts,
    history,
    history_row,
    collect_tuples,
)

# All test datasets end on the day that starts at BASE_TIMESTAMP.
YESTERDAY = BASE_TIMESTAMP - DAY


@pytest.fixture(params=["sample_data", "large_data"])
def realistic_data(request):
    return request.getfixturevalue(request.param)


def get_scores_by_key(df, *key_columns):
    return {row[:-1]: row[-1] for row in collect_tuples(df, *key_columns, "score")}


def test_account_labels_match_brute_force(spark, awkward_data):
    bot_flags_by_user = defaultdict(list)
    for row in brute_force.read_edits(awkward_data):
        bot_flags_by_user[row["user"]].append(row["bot"])
    expected = [
        (
            user,
            len(flags),
            flags.count(True) > flags.count(False),
            hashlib.md5(user.encode()).hexdigest()[0] in "0123",
        )
        for user, flags in bot_flags_by_user.items()
        if user and set(flags) != {None}
    ]
    accounts = collect_tuples(bots.bot_account_classifier(spark, awkward_data))
    assert [account[:-1] for account in accounts] == sorted(expected)
    assert all(0 <= account[-1] <= 1 for account in accounts)


def test_bot_classifier_meets_holdout_auc_threshold(spark, realistic_data):
    holdout_df = bots.bot_account_classifier(spark, realistic_data).filter("held_out")
    assert (
        brute_force.area_under_roc(collect_tuples(holdout_df, "is_bot", "score"))
        >= 0.87
    )


def test_holdout_labels_do_not_leak_into_bot_scores(spark, sample_data):
    edits_df = EDITS.read(spark, sample_data)
    flipped_df = edits_df.withColumn("bot", F.col("bot") != (F.md5("user") < "4"))
    expected = get_scores_by_key(bots.score_accounts(edits_df), "user")
    assert get_scores_by_key(bots.score_accounts(flipped_df), "user") == pytest.approx(
        expected, abs=1e-6
    )


def test_trend_continuation_labels_match_brute_force(spark, awkward_data):
    edits = brute_force.read_edits(awkward_data)
    now = max(row["arrived_at"] for row in edits).timestamp()
    counts = Counter(
        (row["wiki"], row["title"], row["timestamp"] // 300 * 300)
        for row in edits
        if row["wiki"] and row["title"] and brute_force.is_timed(row)
    )
    expected = [
        (
            *page,
            at(start - BASE_TIMESTAMP),
            count,
            (*page, start + 300) in counts,
            start >= YESTERDAY,
        )
        for (*page, start), count in counts.items()
        if count >= 2 and start + 600 <= now
    ]
    periods = collect_tuples(continuation.title_trend_continuation(spark, awkward_data))
    assert [period[:-1] for period in periods] == sorted(expected)
    assert all(0 <= period[-1] <= 1 for period in periods)


def test_trend_continuation_meets_holdout_auc_threshold(spark, realistic_data):
    holdout_df = continuation.title_trend_continuation(spark, realistic_data).filter(
        "held_out"
    )
    assert (
        brute_force.area_under_roc(collect_tuples(holdout_df, "continued", "score"))
        >= 0.68
    )


def test_future_edits_do_not_leak_into_continuation_scores(spark, sample_data):
    def compute_scores(df):
        periods_df = continuation.score_periods(df, BASE_TIMESTAMP + HOUR, YESTERDAY)
        return get_scores_by_key(
            periods_df.filter(F.col("period_start") < at(0)), *periods_df.columns[:3]
        )

    edits_df = EDITS.read(spark, sample_data)
    earlier_df = edits_df.filter(F.col("timestamp") < BASE_TIMESTAMP)
    assert compute_scores(earlier_df) == pytest.approx(
        compute_scores(edits_df), abs=1e-6
    )


def test_forecast_covers_24_hours_for_every_known_wiki(spark, awkward_data):
    hourly_counts = Counter(
        (row["wiki"], row["timestamp"] // HOUR * HOUR)
        for row in brute_force.read_edits(awkward_data)
        if row["wiki"] and brute_force.is_timed(row)
    )
    expected = [
        (
            wiki,
            at(hour - BASE_TIMESTAMP),
            hourly_counts[wiki, hour],
            hourly_counts[wiki, hour - DAY],
        )
        for wiki in {wiki for wiki, hour in hourly_counts if hour < YESTERDAY}
        for hour in range(YESTERDAY, BASE_TIMESTAMP, HOUR)
    ]
    rows = collect_tuples(forecast.wiki_volume_forecast(spark, awkward_data))
    assert [row[:-1] for row in rows] == sorted(expected)
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecast_beats_previous_day_baseline(spark, realistic_data):
    forecast_df = forecast.wiki_volume_forecast(spark, realistic_data)
    actual, naive, predicted = np.array(
        collect_tuples(forecast_df, "actual", "previous_day", "forecast")
    ).T
    assert ((predicted - actual) ** 2).sum() <= ((naive - actual) ** 2).sum()
    assert actual.sum() / 2 <= predicted.sum() <= actual.sum() * 2


def test_forecast_weights_all_history_by_recency(spark):
    ages_by_wiki = {
        "recent": range(1, 21),
        "old": range(40, 60),
        "ancient": range(9_000, 9_020),
    }
    rows = [
        history_row(-days * DAY, wiki=wiki)
        for wiki in ages_by_wiki
        for days in ages_by_wiki[wiki]
    ]
    forecast_df = forecast.forecast_day(history(spark, rows), BASE_TIMESTAMP)
    totals = dict(collect_tuples(forecast_df.groupBy("wiki").sum("forecast")))
    assert totals["recent"] > totals["old"] > totals["ancient"] > 0
    assert sum(totals.values()) == pytest.approx(1)


def test_target_day_does_not_leak_into_forecast(spark, sample_data):
    def compute_predictions(df):
        forecast_df = forecast.forecast_day(df, YESTERDAY).withColumnRenamed(
            "forecast", "score"
        )
        return get_scores_by_key(forecast_df, "wiki", "hour_start")

    edits_df = EDITS.read(spark, sample_data)
    earlier_df = edits_df.filter(F.col("timestamp") < YESTERDAY)
    assert compute_predictions(earlier_df) == pytest.approx(
        compute_predictions(edits_df)
    )


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_wikis_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for row in brute_force.read_edits(data_dir):
        if row["wiki"] and 0 < (row["timestamp"] or 0) < BASE_TIMESTAMP:
            hourly_counts[row["wiki"]][row["timestamp"] % DAY // HOUR] += 1
    rows = collect_tuples(rhythms.wiki_rhythm_clusters(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (wiki, counts.sum(), counts.argmax())
        for wiki, counts in hourly_counts.items()
        if counts.sum() >= 24
    )

    profiles = np.array([hourly_counts[row[0]] / row[1] for row in rows])
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[4] for row in rows] == pytest.approx(
        distances[range(len(rows)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95


@pytest.mark.parametrize("hours", [[3, 3, 3], [3, 3, 9], [3, 3, 3, 3, 9, 15, 21]])
def test_cluster_count_is_capped_by_distinct_daily_profiles(spark, hours):
    rows = [history_row(hour * HOUR, wiki=f"w{n}") for n, hour in enumerate(hours)] * 24
    assignments = collect_dicts(
        rhythms.cluster_daily_profiles(history(spark, rows), BASE_TIMESTAMP + DAY)
    )
    assert {row["cluster"] for row in assignments} == set(range(len(set(hours))))
    assert [row["distance"] for row in assignments] == [0] * len(hours)
