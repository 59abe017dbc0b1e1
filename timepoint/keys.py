"""Composite keys for joins and grouping. Every ID is scoped to its agency."""

AGENCY_DAY_KEY = ["agency", "archive_date"]

# A run is one trip on one day; a visit is one stop of a run.
RUN_KEY = [*AGENCY_DAY_KEY, "trip_id"]
VISIT_KEY = [*RUN_KEY, "stop_sequence"]

# An edition is a complete version of an agency's timetable, in effect until the next one starts.
EDITION_KEY = ["agency", "start_date"]
TRIP_KEY = [*EDITION_KEY, "trip_id"]

# Join key between arrivals and timetable rows within an edition.
CALL_KEY = ["trip_id", "stop_sequence"]

STOP_KEY = ["agency", "stop_id"]
ROUTE_KEY = ["agency", "route_id"]

# A section connects two consecutive stops: an origin and a destination.
SECTION_KEY = ["agency", "o_id", "d_id"]
