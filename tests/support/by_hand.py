"""Simple, sequential Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import gzip
import io
import json
import math
import re
import tarfile
from collections import defaultdict
from datetime import datetime, timedelta

from tests.support.builders import TOKYO_EPOCH


def extract_archives(archives):
    """Yield (archive path, member path, day, agency, text, is_corrupt) per snapshot or corrupt archive."""
    for path, _, content in archives:
        try:
            day = datetime.strptime(
                path.rpartition("/zip/")[2], "%Y年%m月%d日.tar.gz"
            ).date()
        except ValueError:
            continue
        try:
            tar_bytes = gzip.decompress(content)
            with tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:") as tar:
                files = {
                    m.name: tar.extractfile(m).read()
                    for m in tar.getmembers()
                    if m.isfile()
                }
                if any(tar_bytes[tar.offset :]):
                    raise tarfile.ReadError("the members end before the data does")
        except Exception:
            yield path, None, day, None, None, True
            continue
        for member_path, data in files.items():
            match member_path.split("/"):
                case ["data", agency, feed, label, file] if (
                    feed.startswith("TripUpdate")
                    and path.endswith(f"/{label}.tar.gz")
                    and file.endswith(".json")
                    and not file.startswith(".")
                ):
                    yield path, member_path, day, agency, data.decode(
                        errors="replace"
                    ), False


def replay_day(snapshots):
    """Replay one agency's snapshots for a day in order and return the arrival time per (trip, stop sequence)."""
    arrivals, last_seen, snapshot_index = {}, {}, 0
    for text in snapshots:
        try:
            document = json.loads(text)
        except ValueError:
            continue
        if not isinstance(document, dict):
            continue
        snapshot_index += 1
        for entity in document.get("entity") or []:
            update = (entity or {}).get("tripUpdate") or {}
            trip = update.get("trip") or {}
            trip_id = trip.get("tripId")
            if trip_id is None or trip.get("scheduleRelationship") not in (
                None,
                "SCHEDULED",
            ):
                continue
            if last_seen.get(trip_id, snapshot_index - 1) != snapshot_index - 1:
                continue
            last_seen[trip_id] = snapshot_index
            for stop in filter(None, update.get("stopTimeUpdate") or []):
                raw_time = str((stop.get("arrival") or {}).get("time"))
                if stop.get("stopSequence") is not None and re.fullmatch(
                    "[0-9]{1,10}", raw_time
                ):
                    local_time = TOKYO_EPOCH + timedelta(seconds=int(raw_time))
                    arrivals[trip_id, stop["stopSequence"]] = local_time
    return arrivals


def archived_arrivals(archives):
    files_by_agency_day = defaultdict(list)
    for archive_path, member_path, day, agency, text, is_corrupt in extract_archives(
        archives
    ):
        if not is_corrupt:
            files_by_agency_day[agency, day].append((member_path, archive_path, text))
    return [
        (*agency_day, *visit_key, arrival_time)
        for agency_day, files in files_by_agency_day.items()
        for visit_key, arrival_time in replay_day(
            text for *_, text in sorted(files)
        ).items()
    ]


def corrections(old_arrivals, new_arrivals):
    """Return the key, old time, new time and change type of each stop visit whose arrival changed."""
    old, new = (
        {row[:4]: row[4] for row in rows} for rows in (old_arrivals, new_arrivals)
    )
    change_types = {
        (False, True): "inserted",
        (True, False): "withdrawn",
        (True, True): "updated",
    }
    return [
        (
            *visit_key,
            old.get(visit_key),
            new.get(visit_key),
            change_types[visit_key in old, visit_key in new],
        )
        for visit_key in old.keys() | new.keys()
        if old.get(visit_key) != new.get(visit_key)
    ]


def earliest_arrival_times(edges, start_times):
    """Compute earliest arrivals by relaxing (source, target, departure, seconds) edges until convergence."""
    earliest, changed = dict(start_times), True
    while changed:
        changed = False
        for source, target, departure, seconds in edges:
            if source in earliest and (
                departure is None or departure >= earliest[source]
            ):
                arrival = (
                    earliest[source] if departure is None else departure
                ) + seconds
                if arrival < earliest.get(target, math.inf):
                    earliest[target], changed = arrival, True
    return earliest


def pagerank(edges):
    """Compute weighted PageRank by power iteration over (source, target, weight) edges."""
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(150):
        teleport_mass = sum(
            rank * (0.15 if node in out_weights else 1) for node, rank in ranks.items()
        )
        next_ranks = dict.fromkeys(nodes, teleport_mass / len(nodes))
        for source, target, weight in edges:
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = next_ranks
    return ranks


def components(edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for source, target in edges:
        if target not in component_by_node.get(source, ()):
            merged = component_by_node.get(
                source, frozenset([source])
            ) | component_by_node.get(target, frozenset([target]))
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def metres(lat1, lon1, lat2, lon2):
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1, math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2
            )
        )
    )


def dtw_distance(series_a, series_b):
    cost = defaultdict(lambda: math.inf, {(-1, -1): 0})
    for i, a in enumerate(series_a):
        for j, b in enumerate(series_b):
            cost[i, j] = abs(a - b) + min(
                cost[i - 1, j], cost[i, j - 1], cost[i - 1, j - 1]
            )
    return cost[len(series_a) - 1, len(series_b) - 1]


def group_by_prefix(rows, key_length):
    """Group rows by their first ``key_length`` values, dropping those values from each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row[key_length:])
    return groups
