"""Team ratings equal the solution of their linear system."""

from __future__ import annotations

import numpy as np
import pytest

from matchfold import jobs
from matchfold.plans import reductions, results
from tests import builders


def solve(games: list[tuple[int, int, int, int]]) -> dict[int, float]:
    """Ratings from (home, away, home score, away score), by a dense linear solver."""
    teams = sorted({t for g in games for t in g[:2]})
    at = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    moved = np.zeros((n, n))
    for home, away, a, b in games:
        if a != b:
            moved[at[home if a > b else away], at[away if a > b else home]] += 1
    lost = moved.sum(axis=0)
    moved = np.where(lost > 0, moved / np.maximum(lost, 1), 1 / n)
    return dict(zip(teams, np.linalg.solve(np.eye(n) - 0.85 * moved, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ratings_solve_their_system(spark, which, request):
    folder = request.getfixturevalue(which)
    latest = reductions.match_latest(jobs.Lake(spark, folder).matches).collect()
    games = [(r.HomeId, r.AwayId, r.FinalHomeScore, r.FinalAwayScore) for r in latest
             if None not in (r.HomeId, r.AwayId, r.FinalHomeScore, r.FinalAwayScore) and r.HomeId != r.AwayId]
    got = {r.TeamId: r for r in jobs.team_ratings(spark, folder).collect()}
    want = solve(games)
    assert set(got) == set(want)
    assert all(got[t].rating == pytest.approx(want[t], rel=1e-8) for t in want)
    assert sum(r.rating for r in got.values()) == pytest.approx(1)
    assert sum(r.played for r in got.values()) == 2 * len(games)


def test_beating_a_strong_team_counts_for_more(spark):
    games = [(1, 2), (2, 3), (2, 4), (5, 6), (7, 7)]
    rows = [builders.version(i, i, 1, 0, home=h, away=a) for i, (h, a) in enumerate(games)]
    rows.append(builders.version(9, 9, 2, 2, home=3, away=8))
    got = {r.TeamId: r for r in results.team_ratings(spark.createDataFrame(rows, builders.MATCH_SCHEMA)).collect()}
    assert got[1].rating > got[5].rating > got[6].rating
    assert (got[8].played, got[8].wins, got[8].losses) == (1, 0, 0)
    assert 7 not in got


def test_no_matches_give_no_ratings(spark):
    assert results.team_ratings(spark.createDataFrame([], builders.MATCH_SCHEMA)).count() == 0
