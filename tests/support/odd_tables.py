"""Generate small input tables with frequent nulls, duplicates, ties and boundary values.

All data, including the corrupt files, is synthetic. Values are drawn from low-cardinality
sets so that collisions are common.
"""

from __future__ import annotations

import gzip
import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support import builders
from tests.support.builders import at, epoch
from timepoint import tables
from timepoint.plans.study import STATION_AGENCY

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
TRIP_IDS = ["T2", "t2", "T2 ", "2", "002", "", "a,b", 'q"', "ｱ", "𠮷"]
STOP_IDS = ["C100_1", "C100_2", "C1001_1", "c100_1", "", "S", "ｱ", "𠮷"]
STOP_NAMES = ["Ｐａｒｋ", "park ", "Pa rk", "駅前", "\u3000", None]
DELAYS = [
    -3601,
    -3600,
    -61,
    -60,
    0,
    0,
    20,
    60,
    61,
    120,
    180,
    300,
    301,
    420,
    420,
    900,
    3600,
    3601,
]
EDITIONS = {
    STATION_AGENCY: [
        date(2024, 3, 1),
        date(2024, 3, 10),
        date(2024, 3, 22),
        date(2024, 4, 9),
    ],
    "a": [date(2024, 3, 8), date(2024, 3, 14), date(2024, 3, 28)],
    "A": [date(2024, 2, 1)],
    "": [date(2024, 3, 1), date(2024, 3, 12)],
    "100% Tram+Bus": [],
}
HISTORY_DAYS = [date(2024, 3, day) for day in range(5, 29) if day != 13]
UNARCHIVED_DAYS = [date(2024, 3, 10), date(2024, 3, 29)]
ARCHIVED_DAYS = [
    date(2024, 3, 13),
    date(2024, 3, 27),
    date(2024, 4, 1),
    date(2024, 4, 3),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    generator = _TableGenerator(seed)
    for table, rows in [
        (tables.STOP_TIMES, generator.per_edition(generator.stop_times)),
        (tables.STOPS, generator.per_edition(generator.stops)),
        (tables.TRIPS, generator.per_edition(generator.trips)),
        (tables.SERVICE_DAYS, generator.service_days()),
        (tables.ARRIVALS, generator.repeated(generator.arrivals())),
        (tables.TIMETABLE_FILES, generator.timetable_files()),
        (tables.FEED_SNAPSHOTS, generator.feed_snapshots()),
        (tables.FEED_ARCHIVES, generator.feed_archives()),
    ]:
        rows = list(rows)
        generator.shuffle(rows)
        builders.write_table(folder, table, rows)


def _scheduled_seconds(trip_id: str, sequence: int) -> int:
    """Return the scheduled time in seconds. Most trips run near 02:00, the March DST gap in some zones; one crosses midnight."""
    start = (
        86_100
        if trip_id == "002"
        else 6_000 + 480 * (TRIP_IDS.index(trip_id) // 2) ** 2
    )
    return start + 120 * sequence


class _TableGenerator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_null(self, value, null_rate: float = 0.04):
        return None if self.chance(null_rate) else value

    def repeated(self, rows):
        return [row for row in rows for _ in range(self.choice([1] * 8 + [2, 3]))]

    def per_edition(self, generate_rows):
        for agency, start_dates in EDITIONS.items():
            rows = list(generate_rows())
            for start_date in start_dates:
                changed_keys = {
                    key for key in (*TRIP_IDS, *STOP_IDS) if self.chance(0.4)
                }
                rows = [r for r in rows if r[0] not in changed_keys] + [
                    r for r in generate_rows() if r[0] in changed_keys
                ]
                yield from self.repeated((agency, start_date, *row) for row in rows)

    def stop_times(self):
        for trip_index, trip_id in enumerate(TRIP_IDS):
            sequences = [s for s in range(trip_index % 2, 8) if self.chance(0.95)]
            for sequence in sequences if self.chance(0.9) else []:
                for offset in self.choice(
                    [[0]] * 16 + [[60], [0, 0], [0, -60], [-3600, 0, 3000]]
                ):
                    default_stop_id = STOP_IDS[
                        (trip_index + sequence * (1 + trip_index % 3)) % len(STOP_IDS)
                    ]
                    arrival_seconds = (
                        _scheduled_seconds(trip_id, sequence) + offset
                    ) % self.choice([86_400, 10**6])
                    yield (
                        self.or_null(trip_id, 0.01),
                        self.or_null(sequence, 0.01),
                        self.or_null(
                            self.choice(STOP_IDS)
                            if self.chance(0.05)
                            else default_stop_id
                        ),
                        self.or_null(arrival_seconds),
                        self.or_null(
                            max(arrival_seconds + self.choice([0, 0, 30, -30]), 0)
                        ),
                        self.choice([None, 'to "X", via Y']),
                    )

    def stops(self):
        for stop_id in [*self.choices(STOP_IDS, k=12), None]:
            yield (
                stop_id,
                self.choice(STOP_NAMES),
                self.or_null(
                    self.choice([35.0, 35.0, 35.0008, 35.0016, -0.005, 0.0, 139.0])
                ),
                self.or_null(self.choice([139.0, 139.0, 139.0, 139.0005, 0.0])),
                self.choice([None, 0, 1]),
                self.choice([None, None, None, "C100", "S", ""]),
            )

    def trips(self):
        for trip_id in [*TRIP_IDS[1:], *self.choices(TRIP_IDS, k=3), None]:
            yield (
                trip_id,
                self.or_null(self.choice(["R1", "r1", ""]), 0.1),
                self.choice([None, 0, 1]),
                self.choice(["daily", "daily", "even", "unlisted", None]),
                self.choice(["B1", "B1", "", None]),
            )

    def service_days(self):
        yield from (("daily", day) for day in HISTORY_DAYS)
        yield from (("even", day) for day in HISTORY_DAYS if day.day % 2 == 0)

    def arrivals(self):
        for agency in EDITIONS:
            for day in (day for day in HISTORY_DAYS if self.chance(0.9)):
                for trip_id in (trip_id for trip_id in TRIP_IDS if self.chance(0.85)):
                    for sequence in (s for s in range(9) if self.chance(0.8)):
                        arrived_at = at(
                            day,
                            _scheduled_seconds(trip_id, sequence) + self.choice(DELAYS),
                        )
                        arrived_at = (
                            builders.TOKYO_EPOCH if self.chance(0.005) else arrived_at
                        )
                        yield agency, day, trip_id, sequence, arrived_at

    def timetable_files(self):
        file_specs = [
            ("stop_times.txt", tables.STOP_TIMES, self.stop_times),
            ("stops.txt", tables.STOPS, self.stops),
            ("trips.txt", tables.TRIPS, self.trips),
        ]
        for agency in filter(None, EDITIONS):
            for folder in [
                "2024-03-10",
                "2024-03-30",
                "2024-02-30",
                "2024-3-1",
                "latest",
            ]:
                for site in self.sample(["one", "x/two"], self.choice([1, 2])):
                    for name, table, generate_rows in file_specs:
                        text = self.csv(
                            table.columns[2:], self.repeated(generate_rows())
                        )
                        yield f"{site}/gtfs/{agency}/{folder}/{name}", text
        yield "one/gtfs/a/2024-03-01/old/stops.txt", "stop_id\nX"
        yield "one/gtfs/a/2024-03-01/my_stops.txt", "stop_id\nX"
        yield "one/gtfs/A/2024-02-01/stop_times.txt", ",".join(
            tables.STOP_TIMES.columns
        )
        yield "one/gtfs/A/2024-02-01/stops.txt", ""

    def csv(self, columns, rows):
        header = [name for name in [*columns, "extra"] if self.chance(0.97)]
        self.shuffle(header)
        lines = [",".join(map(self.quoted, header))]
        for row in rows:
            values = dict(zip(columns, row))
            fields = [
                self.quoted(self.field(name, values.get(name))) for name in header
            ]
            fields = self.choice(
                [fields] * 30 + [fields[:-1], [*fields, "more"], [], [" "]]
            )
            lines.append(",".join(fields))
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + self.choice(["", line_ending, line_ending * 2])
        )

    def field(self, name, value):
        if value is None or isinstance(value, str):
            return value or ""
        if name.endswith("_time"):
            value = f"{value // 3600:0{self.choice([1, 2])}}:{value // 60 % 60:02}:{value % 60:02}"
        edge_cases = [
            "8:60:00",
            "100:00:00",
            "8:05",
            "１",
            "-1",
            "+.5e1",
            "1.",
            "1e999",
            "NaN",
            "1d",
            "\t1",
        ]
        return self.choice(
            [*edge_cases, "1234567890"]
            if self.chance(0.04)
            else [f"{value}", f" {value} "]
        )

    def quoted(self, text):
        needs_quoting = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quoting or self.chance(0.2)
            else text
        )

    def day_of_files(self, agency, day):
        """Yield a day's snapshots. A suffixed feed's paths sort before or after the base feed's, depending on the separator."""
        for feed in ["TripUpdate", "TripUpdate-b", "TripUpdate_c", "Vehicles"]:
            poll_seconds, text = 5_400, "{}"
            for index in range(8):
                poll_seconds += self.choice([0, 300, 300, 900, 901])
                text = text if self.chance(0.2) else self.document(day)
                name = self.choice(
                    [f"{index}"] * 12 + [f".{index}", f"{index}.json.tmp/x"]
                )
                yield builders.snapshot_path(agency, day, name, feed), at(
                    day, poll_seconds
                ), text

    def document(self, day):
        trip_ids = [trip_id for trip_id in [*TRIP_IDS[:7], None] if self.chance(0.85)]
        entities = [self.entity(day, trip_id) for trip_id in self.repeated(trip_ids)]
        text = json.dumps(
            {"entity": entities}, ensure_ascii=False, indent=self.choice([None, 1])
        )
        malformed = [
            "",
            "<html>",
            "[]",
            "null",
            text[:-2],
            text + "}",
            f"{text},{text}",
            "{'a':1}",
        ]
        empty = ["{}", '{"entity":null}', ' {"entity":[]}\n']
        return self.choice([*malformed, *empty]) if self.chance(0.15) else text

    def entity(self, day, trip_id):
        if self.chance(0.04):
            return self.choice(
                [None, {"alert": {}}, {"tripUpdate": None}, {"tripUpdate": {}}]
            )
        updates = []
        for sequence in self.choices(range(9), k=self.choice([0, 3, 6])):
            time = epoch(
                at(
                    day,
                    _scheduled_seconds(trip_id or self.choice(TRIP_IDS), sequence)
                    + self.choice(DELAYS),
                )
            )
            time = self.choice(
                [time, str(time)] * 12 + [time * 1000, None, "", 0, "007"]
            )
            updates.append(
                self.or_null(
                    {"stopSequence": self.or_null(sequence), "arrival": {"time": time}}
                )
            )
        relationship = self.choice(["SCHEDULED", None] * 12 + ["CANCELED", "scheduled"])
        trip = {"tripId": trip_id, "scheduleRelationship": relationship}
        return {"tripUpdate": {"trip": trip, "stopTimeUpdate": self.or_null(updates)}}

    def feed_snapshots(self):
        for agency in filter(None, EDITIONS):
            for day in UNARCHIVED_DAYS:
                for path, polled_at, text in self.day_of_files(agency, day):
                    ingestion_lag = timedelta(
                        seconds=self.choice([1, 1, 300, 301, 9_000, 2_000_000])
                    )
                    yield path, polled_at, polled_at + ingestion_lag, text
        noon = at(UNARCHIVED_DAYS[0], "12:00")
        yield "data/a/TripUpdate/2024年02月30日/1.json", noon, noon, "{}"
        yield "old/data/a/TripUpdate/2024年03月10日/1.json", noon, noon, "{}"

    def feed_archives(self):
        for day in ARCHIVED_DAYS:
            archives_by_site = {}
            for site in ["one", "x/two"]:
                agencies = self.sample([name for name in EDITIONS if name], 3)
                members = [
                    (path, text)
                    for agency in agencies
                    for path, _, text in self.day_of_files(agency, day)
                ]
                members += [
                    (path, self.document(day)) for path, _ in self.sample(members, 5)
                ]
                members += [
                    (builders.snapshot_path("a", day, "folder"), None),
                    (builders.snapshot_path("a", day, "bytes"), b'{"id":"\xff"}'),
                    (
                        builders.snapshot_path("a", day + timedelta(1), 0),
                        self.document(day),
                    ),
                ]
                self.shuffle(members)
                archives_by_site[site] = valid_archive = builders.archive(members)
            archives_by_site |= {
                "cut": valid_archive[:-20],
                "checksum": valid_archive[:-8] + bytes(4) + valid_archive[-4:],
                "empty": b"",
                "plain": gzip.decompress(valid_archive),
                "no-tar": gzip.compress(b"no tar in here" * 99),
            }
            for site, content in archives_by_site.items():
                landed_at = at(day + timedelta(self.choice([1, 1, 19])), "03:00")
                yield builders.archive_path(day, site), landed_at, content
        yield "one/zip/2024年02月30日.tar.gz", landed_at, valid_archive
        yield "one/zip/transfer.log", landed_at, b"log"
