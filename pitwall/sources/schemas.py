"""Declared schemas of the seven raw feeds.

Text sources are never inferred: every reader binds these schemas. Ids are 64-bit.
``RAW_TABLE_SCHEMAS`` are the schemas of the external raw tables (``dob`` stays text),
``INGEST_SCHEMAS`` the narrower ones each ingest declares (no delivery column).
"""

from __future__ import annotations

CIRCUITS = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING"
)
_RESULT_FIELDS = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, "
    "statusId INT"
)
RESULTS = _RESULT_FIELDS
RESULTS_DELIVERED = _RESULT_FIELDS + ", file_date DATE"
_QUALIFYING_FIELDS = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)
QUALIFYING = _QUALIFYING_FIELDS
QUALIFYING_DELIVERED = _QUALIFYING_FIELDS + ", file_date DATE"
_LAP_FIELDS = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
LAP_TIMES = _LAP_FIELDS
LAP_TIMES_DELIVERED = _LAP_FIELDS + ", file_date DATE"

# The six feeds registered in the raw layer, with the schema each external table declares.
RAW_TABLE_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "lap_times": LAP_TIMES_DELIVERED,
    "qualifying": QUALIFYING_DELIVERED,
}

# Every feed as delivered, delivery day included, for analytics over the raw rows.
DELIVERED_SCHEMAS = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS_DELIVERED,
    "qualifying": QUALIFYING_DELIVERED,
    "lap_times": LAP_TIMES_DELIVERED,
}
