"""Check exclusive audience allocation and archived model comparison against pure Python reference implementations."""

from collections import Counter, defaultdict
from statistics import fmean

from kinreach.operators import allocation
from kinreach.queries.models import model_archive_compare
from kinreach.queries.scoring import audience_exclusive_allocation
from tests import brute_force
from tests.support import assert_same_rows, run_sql

RANKED_CANDIDATES_SQL = """
    SELECT log_day, agsid, cid, p0, row_number() OVER (PARTITION BY cid, log_day ORDER BY rounded, agsid) AS own_place,
           audience_size
    FROM scores JOIN campaigns USING (cid) ORDER BY own_place, cid
"""


def test_exclusive_allocation_fills_campaigns_round_robin(spark, archive, monkeypatch):
    monkeypatch.setattr(allocation, "PLACES_PER_BLOCK", 9)
    allocated_users = set()
    allocated_counts = Counter()
    expected = []
    for day, agsid, cid, p0, campaign_rank, audience_size in run_sql(
        archive, RANKED_CANDIDATES_SQL
    ):
        if (day, agsid) not in allocated_users and allocated_counts[
            day, cid
        ] < audience_size:
            allocated_users.add((day, agsid))
            allocated_counts[day, cid] += 1
            expected.append(
                (day, agsid, cid, p0, campaign_rank, allocated_counts[day, cid])
            )
    assert_same_rows(audience_exclusive_allocation(spark, archive), expected)


def test_archived_models_are_compared_with_latest_model(spark, odd_archive, tmp_path):
    training_sets = defaultdict(list)
    profiles_by_day = defaultdict(dict)
    audience_sizes = dict(run_sql(odd_archive, "FROM campaigns"))
    for cid, run_day, *row in run_sql(
        odd_archive, "SELECT cid, run_day, profile, label FROM stored_rows"
    ):
        training_sets[cid, run_day].append(row)
    for day, agsid, profile in run_sql(
        odd_archive, "SELECT log_day, agsid, profile FROM profiled_users"
    ):
        profiles_by_day[day][agsid] = profile
    models = {
        key: brute_force.fit_naive_bayes(rows)
        for key, rows in training_sets.items()
        if len({row[1] for row in rows}) == 2
    }

    def score_and_select_audience(model_key, day):
        scores = {
            agsid: p0
            for agsid, user_profile in profiles_by_day[day].items()
            if (p0 := models[model_key](user_profile)) is not None
        }
        return scores, set(
            sorted(scores, key=lambda agsid: (round(scores[agsid], 9), agsid))[
                : audience_sizes[model_key[0]]
            ]
        )

    expected = []
    for model_key, day in (
        (model_key, day)
        for model_key in models
        if model_key[0] in audience_sizes
        for day in profiles_by_day
    ):
        latest_key = max(
            other_key for other_key in models if other_key[0] == model_key[0]
        )
        (scores, audience), (latest_scores, latest_audience) = (
            score_and_select_audience(model_key, day),
            score_and_select_audience(latest_key, day),
        )
        score_diffs = [
            abs(p0 - latest_scores[agsid])
            for agsid, p0 in scores.items()
            if agsid in latest_scores
        ]
        counts = len(scores), len(audience), len(audience & latest_audience)
        expected.append(
            (*model_key, day, *counts, fmean(score_diffs) if score_diffs else None)
        )
    assert_same_rows(model_archive_compare(spark, odd_archive, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("cid=*/run_day=*/model/metadata"))) == len(models)
