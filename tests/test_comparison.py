"""Comparing builds of the warehouse, and the list of open requests (rows made up for the tests)."""

from __future__ import annotations

import datetime
import math

from pitlane.plans.backlog import fetch_backlog
from tests.builders import frame
from tests.test_pages import page, race_page

CUT = "2024-07-01T00:00:00.000000"


def test_open_requests_and_their_reasons(spark):
    calendar = [{"season": "2020", "round": "1", "date": "2020-03-01"}, {"season": "2020", "round": "2", "date": "2031-03-01"}]
    two = {"season": "2020", "round": "1", "Results": [{"position": "1"}, {"position": "2"}]}
    rows = [
        race_page(1, "2020/races", calendar), page(2, "2020/drivers", {"total": "0", "DriverTable": {"Drivers": []}}),
        page(3, "2020/1/results", {"total": "3", "RaceTable": {"Races": [two]}}), page(4, "2020/1/results", "no JSON", at=datetime.datetime(2025, 2, 1)),
        page(5, "2020/1/sprint", {"total": "0", "RaceTable": {"Races": []}}), page(6, "2020/1/laps", {"total": "0"}), page(7, "2020/1/laps", "{", offset=100),
    ]
    got = {r["endpoint"]: tuple(r)[1:] for r in fetch_backlog(frame(spark, "api_pages", rows)).collect()}
    missing = ("missing", 0, None)
    assert got == {
        "circuits": missing, "2020/constructors": missing, "2020/1/qualifying": missing, "2020/1/pitstops": missing,
        "2020/1/results": ("incomplete", 2, 3), "2020/1/laps": ("broken", 0, 0),
    }
