"""Tests comparing network queries with brute-force results over links and hops from the reference SQL."""

import unicodedata
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import by_hand
from tests.support.builders import at
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows

QUERIES = [
    "fastest_times_from_hub",
    "earliest_arrivals_from_hub",
    "station_importance",
    "slow_corridors",
    "match_stops_across_agencies",
]


class Scenario:
    def __init__(self, results, folder, name):
        self.result = lambda query: results.get(query, name)
        self.hops = reference_sql_rows(folder, "section_delays_by_sequence")
        self.directory = reference_sql_rows(folder, "stop_directory")
        links = by_hand.group_by_prefix(reference_sql_rows(folder, "station_links"), 1)
        self.links = {agency: rows for (agency,), rows in links.items()}

    def hub(self, agency):
        departures = Counter()
        for source, _, hop_count, _ in self.links[agency]:
            departures[source] += hop_count
        return min(departures, key=lambda station: (-departures[station], station))


@pytest.fixture(scope="module", params=["odd", "medium"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def case(results, folders, tables):
    return Scenario(results, folders[tables], tables)


def test_fastest_times_from_hub(case):
    expected = []
    for agency, links in case.links.items():
        hub = case.hub(agency)
        times = by_hand.earliest_arrival_times(
            [(a, b, None, cost) for a, b, _, cost in links], {hub: 0}
        )
        expected += [(agency, station, hub, time) for station, time in times.items()]
    assert_same_rows(case.result("fastest_times_from_hub"), expected)


def test_earliest_arrivals_from_hub(case):
    station_by_stop = {row[:2]: row[4] for row in case.directory}
    rides = []
    for agency, day, _, _, o_id, d_id, entered_at, duration, *_ in case.hops:
        source, target = (
            station_by_stop.get((agency, stop), stop) for stop in (o_id, d_id)
        )
        if duration >= 0 and source != target:
            departure_seconds = (entered_at - at(day, 0)) // timedelta(seconds=1)
            rides.append((agency, day, source, target, departure_seconds, duration))
    expected = []
    for (agency, day), edges in by_hand.group_by_prefix(rides, 2).items():
        hub = case.hub(agency)
        times = by_hand.earliest_arrival_times(edges, {hub: 7 * 3600})
        expected += [
            (agency, day, station, hub, at(day, time))
            for station, time in times.items()
        ]
    assert_same_rows(case.result("earliest_arrivals_from_hub"), expected)


def test_station_importance(case):
    expected = {
        (agency, station): rank
        for agency, links in case.links.items()
        for station, rank in by_hand.pagerank([link[:3] for link in links]).items()
    }
    actual = collect_rows(case.result("station_importance"))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, rel=1e-3)


def test_slow_corridors(case):
    sections = by_hand.group_by_prefix(
        [(hop[0], *hop[4:6], hop[-1]) for hop in case.hops], 3
    )
    total_delays = {
        key: sum(delay for (delay,) in delays) for key, delays in sections.items()
    }
    slow_sections = [
        key
        for key, hops in sections.items()
        if len(hops) >= 10 and total_delays[key] / len(hops) > 20
    ]
    corridors = by_hand.components(
        ((agency, o), (agency, d)) for agency, o, d in slow_sections
    )
    expected = []
    for section in slow_sections:
        stops = corridors[section[:2]]
        members = [candidate for candidate in slow_sections if candidate[:2] in stops]
        expected.append(
            (*section, min(stops)[1], len(members), sum(map(total_delays.get, members)))
        )
    assert expected
    assert_same_rows(case.result("slow_corridors"), expected)


def test_match_stops_across_agencies(case):
    normalized_stops = [
        (
            "".join(unicodedata.normalize("NFKC", name or "").lower().split()),
            (agency, stop),
            lat,
            lon,
        )
        for agency, stop, _, name, _, lat, lon in case.directory
    ]
    components = by_hand.components(
        (stop_a, stop_b)
        for (name,), stops in by_hand.group_by_prefix(normalized_stops, 1).items()
        for stop_a, *coords_a in stops
        for stop_b, *coords_b in stops
        if stop_a == stop_b
        or (
            name
            and None not in coords_a + coords_b
            and by_hand.metres(*coords_a, *coords_b) <= 100
        )
    )
    assert any(len(members) > 1 for members in components.values())
    expected = [
        (*stop, *min(members), len(members)) for stop, members in components.items()
    ]
    assert_same_rows(case.result("match_stops_across_agencies"), expected)
