"""Envelope unwrapping and flattening of landed JSON pages (bodies made up for the tests)."""

from __future__ import annotations

import datetime
import json

import pytest
from pitlane.sources import flatten, pages
from tests.builders import frame

T0 = datetime.datetime(2025, 1, 1)


def page(pid, endpoint, mrdata, offset=0, at=T0):
    body = mrdata if isinstance(mrdata, str) else json.dumps({"MRData": mrdata})
    return {"page_id": pid, "endpoint": endpoint, "page_offset": offset, "fetched_at": at, "body": body}


def race_page(pid, endpoint, races, **kw):
    return page(pid, endpoint, {"total": "1", "RaceTable": {"Races": races}}, **kw)


def test_unwrap_counts(spark):
    rows = [
        page(1, "2020/drivers", {"DriverTable": {"Drivers": [{"driverId": "a"}, {"driverId": "b"}]}}),
        race_page(2, "2020/1/results", {"season": "2020", "round": "1"}),
        race_page(3, "2020/2/sprint", []),
        page(4, "2020/things", {"total": "1", "ThingTable": {"Things": [{"x": "1"}]}}),
        page(5, "2020/seasons", {"SeasonTable": {"Seasons": [{"season": "2020"}]}}),
        page(6, "2020/races", {"DriverTable": {"Drivers": [{"driverId": "a"}]}}),
        page(7, "2020/races", '{"MRData": {"total": "1", "RaceTable": {"Races": [', offset=1),
    ]
    out = {r["page_id"]: (r["list_name"], r["record_count"])
           for r in pages.unwrap_envelope(frame(spark, "api_pages", rows)).collect()}
    assert out == {
        1: ("DriverTable.Drivers", 2), 2: ("RaceTable.Races", 1), 3: ("RaceTable.Races", 0),
        4: ("ThingTable.Things", 1), 5: ("SeasonTable.Seasons", 1), 6: ("DriverTable.Drivers", 1),
    }
    read = {r["page_id"]: (r["valid"], r["total"], r["table_key"])
            for r in pages.read_pages(frame(spark, "api_pages", rows)).collect()}
    assert read[7] == (False, None, None) and read[4] == (True, 1, "ThingTable") and read[1] == (True, None, "DriverTable")


def test_only_a_lone_json_object_is_valid(spark):
    good = ['{"MRData":{}}', ' {"a": 1}\n\n', "{}", '{"a":{"b":"]}"}}', '{"MRData":null}']
    bad = ['{"MRData":{}}] x', '{"MRData":{}} x', '{"MRData":{}}{}', '{"a":1},{"b":2}', "[{}]", "[]", "null", "1", "", " ", '{"a":1', '{"a":[1,2}', '{"a":1}}',
           '{"a":1}]}', '{"a":1}],"end":"x"}', "{'a':1}", "{a:1}", '{"a":01}', "\\"]
    rows = [page(i, "2020/drivers", body) for i, body in enumerate(good + bad)]
    read = {r.page_id: r.valid for r in pages.read_pages(frame(spark, "api_pages", rows)).collect()}
    assert [body for i, body in enumerate(good + bad) if read[i]] == good


def test_circuit_without_location(spark):
    rows = [page(1, "circuits", {"CircuitTable": {"Circuits": [{"circuitId": "x", "circuitName": "X"}]}})]
    r = flatten.flatten_circuits(frame(spark, "api_pages", rows)).first()
    assert (r["location"], r["country"], r["lat"], r["lng"], r["alt"], r["url"]) == ("", "", 0.0, 0.0, 0, "")


def test_result_time_fallbacks(spark):
    items = [
        {"Driver": {"driverId": "a"}, "time": "1:00.0", "Time": {"time": "9:99", "millis": "60000"}},
        {"Driver": {"driverId": "b"}, "Time": {"time": "+1.5"}},
        {"Driver": {"driverId": "c"}},
    ]
    rows = [race_page(1, "2020/3/results", [{"season": "2020", "round": "3", "Results": items}])]
    out = {r["driverid"]: (r["time"], r["milliseconds"], r["number"], r["grid"])
           for r in flatten.flatten_results(frame(spark, "api_pages", rows)).collect()}
    assert out == {"a": ("1:00.0", "60000", "", None), "b": ("+1.5", "", "", None), "c": ("", "", "", None)}


def test_lone_race_object_counts_as_one_race(spark):
    rows = [race_page(1, "2020/3/results", {"season": "2020", "round": "3", "Results": [{"Driver": {"driverId": "a"}}]})]
    assert flatten.flatten_results(frame(spark, "api_pages", rows)).count() == 1


def test_empty_sprint_list_beats_results(spark):
    race = {"season": "2021", "round": "2", "SprintResults": [], "Results": [{"Driver": {"driverId": "a"}}]}
    fallback = {"season": "2021", "round": "3", "Results": [{"Driver": {"driverId": "b"}}]}
    rows = [race_page(1, "2021/2/sprint", [race]), race_page(2, "2021/3/sprint", [fallback])]
    out = flatten.flatten_sprint_results(frame(spark, "api_pages", rows)).collect()
    assert [(r["round"], r["driverid"]) for r in out] == [("3", "b")]


def test_lap_number_from_enclosing_lap(spark):
    laps = [{"number": str(n), "Timings": [{"driverId": d, "position": str(i + 1), "time": "1:30.0"}
                                           for i, d in enumerate("abc")]} for n in (1, 2)]
    rows = [race_page(1, "2020/1/laps", [{"season": "2020", "round": "1", "Laps": laps}])]
    out = flatten.flatten_lap_times(frame(spark, "api_pages", rows)).collect()
    assert len(out) == 6 and sorted({r["lap"] for r in out}) == ["1", "2"]


def test_refetched_page_counts_once_and_invalid_latest_is_skipped(spark):
    one = {"season": "2020", "round": "1", "Results": [{"Driver": {"driverId": "a"}}]}
    two = {"season": "2020", "round": "1", "Results": [{"Driver": {"driverId": "a"}}, {"Driver": {"driverId": "b"}}]}
    rows = [race_page(1, "2020/1/results", [one]),
            race_page(2, "2020/1/results", [two], at=T0 + datetime.timedelta(days=1)),
            page(3, "2020/1/results", '{"MRData": {"RaceTa', at=T0 + datetime.timedelta(days=2))]
    assert flatten.flatten_results(frame(spark, "api_pages", rows)).count() == 2


def test_page_files_round_trip(spark, tmp_path):
    from pitlane.sources.pages import read_page_files

    race = {"season": "2020", "round": "4", "Results": [{"Driver": {"driverId": "a"}}]}
    target = tmp_path / "pages" / "2020" / "4" / "results"
    target.mkdir(parents=True)
    (target / "offset=0.json").write_text(json.dumps({"MRData": {"RaceTable": {"Races": [race]}}}))
    got = read_page_files(spark, str(tmp_path / "pages"))
    row = got.first()
    assert (row["endpoint"], row["page_offset"]) == ("2020/4/results", 0)
    assert [r["driverid"] for r in flatten.flatten_results(got).collect()] == ["a"]


def season_pages():
    def results(pid, year, rnd, *drivers, **kw):
        cars = [{"Driver": {"driverId": d}, "Constructor": {"constructorId": "t"}, "position": str(i + 1), "points": str(10 - i), "grid": "1", "number": "7"} for i, d in enumerate(drivers)]
        return race_page(pid, f"{year}/{rnd}/results", [{"season": year, "round": rnd, "Results": cars}], **kw)

    out = [page(1, "circuits", {"CircuitTable": {"Circuits": [{"circuitId": "x"}]}})]
    for i, year in enumerate(("2019", "2020")):
        out += [
            page(10 + i, f"{year}/drivers", {"DriverTable": {"Drivers": [{"driverId": "a"}, {"driverId": "b"}]}}),
            race_page(20 + i, f"{year}/races", [{"season": year, "round": r, "date": f"{year}-0{r}-01", "Circuit": {"circuitId": "x"}} for r in "12"]),
            results(30 + i, year, "1", "a", "b"),
            results(40 + i, year, "2", "b", "a", "c"),
        ]
    return out


def test_saved_response_files_read_back_as_pages(spark, tmp_path):
    data = frame(spark, "api_pages", season_pages())
    rows = data.selectExpr("body", "endpoint", "page_offset", "string(fetched_at) AS fetched_at", "page_id")
    rows.write.partitionBy(*pages.SAVED_PAGE_FOLDERS).text(str(tmp_path / "saved"))
    got = pages.read_saved_pages(spark, str(tmp_path / "saved")).collect()
    assert {(r.page_id, r.endpoint, r.page_offset, r.fetched_at, r.body.strip()) for r in got} == {tuple(r) for r in data.collect()}
