"""Driver ranking against a direct solution of its equations (results made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.plans import silver
from pitlane.plans.driver_ranking import driver_ranking_by_teammates
from tests.builders import frame, result


def solved(wins: dict[tuple[int, int], int], drivers: list[int]) -> dict[int, float]:
    n, place = len(drivers), {d: i for i, d in enumerate(drivers)}
    votes = np.zeros((n, n))
    for (ahead, behind), count in wins.items():
        votes[place[ahead], place[behind]] += count
    given = votes.sum(axis=0)
    shares = np.where(given > 0, votes / np.maximum(given, 1), 1 / n)
    return dict(zip(drivers, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n)), strict=True))


def test_scores_solve_the_ranking_equations(spark):
    rng = np.random.default_rng(3)
    rows, wins = [], {}
    for race in range(1, 60):
        grid = rng.permutation(14)
        for place, driver in enumerate(grid.tolist()):
            rows.append(result(race, driver, constructorid=(driver + race // 9) % 7 if driver else None, positionorder=place + 1))
        for i, ahead in enumerate(grid.tolist()):
            for behind in grid[i + 1 :].tolist():
                if ahead and behind and (ahead + race // 9) % 7 == (behind + race // 9) % 7:
                    wins[ahead, behind] = wins.get((ahead, behind), 0) + 1
    rows += [result(99, 50, constructorid=9, positionorder=1), result(99, 51, constructorid=9, positionorder=2), result(99, 52, constructorid=9, positionorder=None)]
    wins[50, 51] = 1
    cleaned = silver.silver_results(frame(spark, "results", rows + rows[:40]))
    got = {r["driver_id"]: r for r in driver_ranking_by_teammates(cleaned).collect()}
    drivers = sorted({d for pair in wins for d in pair})
    assert sorted(got) == drivers
    assert {d: r["score"] for d, r in got.items()} == pytest.approx(solved(wins, drivers), rel=1e-3)
    assert sum(r["score"] for r in got.values()) == pytest.approx(1)
    for d in drivers:
        assert got[d]["duels_won"] == sum(n for (a, _), n in wins.items() if a == d)
        assert got[d]["duels_lost"] == sum(n for (_, b), n in wins.items() if b == d)


def test_no_duels_give_no_rows(spark):
    assert driver_ranking_by_teammates(silver.silver_results(frame(spark, "results", [result(1, 1)]))).count() == 0
