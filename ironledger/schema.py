"""Column contract of a powerlifting results snapshot.

A snapshot is a CSV file holding one lifter's result per record. Its header
names 42 columns in a fixed order; that order matters because a row's
identity (``row_hash``) is computed over the values in file order.
"""

from __future__ import annotations

# The 42 CSV header names of a results snapshot, in file order.
SOURCE_HEADER = [
    "Name", "Sex", "Event", "Equipment", "Age", "AgeClass", "BirthYearClass",
    "Division", "BodyweightKg", "WeightClassKg",
    "Squat1Kg", "Squat2Kg", "Squat3Kg", "Squat4Kg", "Best3SquatKg",
    "Bench1Kg", "Bench2Kg", "Bench3Kg", "Bench4Kg", "Best3BenchKg",
    "Deadlift1Kg", "Deadlift2Kg", "Deadlift3Kg", "Deadlift4Kg", "Best3DeadliftKg",
    "TotalKg", "Place", "Dots", "Wilks", "Glossbrenner", "Goodlift", "Tested",
    "Country", "State", "Federation", "ParentFederation", "Date",
    "MeetCountry", "MeetState", "MeetTown", "MeetName", "Sanctioned",
]

# Raw-table column names: the header names lower-cased.
RAW_COLUMNS = [name.lower() for name in SOURCE_HEADER]

# Partition columns of the landed raw table, all kept as zero-padded text.
PARTITION_COLUMNS = ["year", "month", "day"]

# Header name -> cleansed column name. A generic CamelCase rule would not do:
# WeightClassKg becomes weightclass_kg, so the map is spelled out.
CLEANSED_NAMES = {
    "Name": "name",
    "Sex": "sex",
    "Event": "event",
    "Equipment": "equipment",
    "Age": "age",
    "AgeClass": "age_class",
    "BirthYearClass": "birth_year_class",
    "Division": "division",
    "BodyweightKg": "bodyweight_kg",
    "WeightClassKg": "weightclass_kg",
    "Squat1Kg": "squat_1_kg",
    "Squat2Kg": "squat_2_kg",
    "Squat3Kg": "squat_3_kg",
    "Squat4Kg": "squat_4_kg",
    "Best3SquatKg": "best_3_squat_kg",
    "Bench1Kg": "bench_1_kg",
    "Bench2Kg": "bench_2_kg",
    "Bench3Kg": "bench_3_kg",
    "Bench4Kg": "bench_4_kg",
    "Best3BenchKg": "best_3_bench_kg",
    "Deadlift1Kg": "deadlift_1_kg",
    "Deadlift2Kg": "deadlift_2_kg",
    "Deadlift3Kg": "deadlift_3_kg",
    "Deadlift4Kg": "deadlift_4_kg",
    "Best3DeadliftKg": "best_3_deadlift_kg",
    "TotalKg": "total_kg",
    "Place": "place",
    "Dots": "dots",
    "Wilks": "wilks",
    "Glossbrenner": "glossbrenner",
    "Goodlift": "goodlift",
    "Tested": "tested",
    "Country": "country",
    "State": "state",
    "Federation": "federation",
    "ParentFederation": "parent_federation",
    "Date": "date",
    "MeetCountry": "meet_country",
    "MeetState": "meet_state",
    "MeetTown": "meet_town",
    "MeetName": "meet_name",
    "Sanctioned": "sanctioned",
}

CLEANSED_COLUMNS = [CLEANSED_NAMES[h] for h in SOURCE_HEADER]

# Audit columns appended to every cleansed row, after row_hash.
AUDIT_COLUMNS = [
    "source_system", "source_table", "inserted_at", "job_name", "job_id",
    "job_run_id", "is_deleted",
]

# Code lists of the enumerated fields (case-sensitive, untrimmed).
SEX_CODES = ["M", "F", "Mx"]
EVENT_CODES = ["S", "B", "D", "SB", "SD", "BD", "SBD"]
EQUIPMENT_CODES = ["Raw", "Straps", "Wraps", "Single-ply", "Multi-ply", "Unlimited"]
TESTED_CODES = ["Yes", "No"]
SANCTIONED_CODES = ["Yes", "No"]
# Non-numeric Place values that are allowed besides an integer rank.
PLACE_CODES = ["DQ", "DD", "NS", "G"]

# Fields holding a signed number or nothing: body weight and the 15 attempts.
SIGNED_NUMBER_FIELDS = [
    "BodyweightKg",
    "Squat1Kg", "Squat2Kg", "Squat3Kg", "Squat4Kg", "Best3SquatKg",
    "Bench1Kg", "Bench2Kg", "Bench3Kg", "Bench4Kg", "Best3BenchKg",
    "Deadlift1Kg", "Deadlift2Kg", "Deadlift3Kg", "Deadlift4Kg", "Best3DeadliftKg",
]
# Fields holding a number >= 0 or nothing.
NON_NEGATIVE_FIELDS = ["Age", "TotalKg", "Dots", "Wilks", "Glossbrenner", "Goodlift"]
# Code-list fields, with whether an empty value is allowed.
ENUM_FIELDS = {
    "Sex": (SEX_CODES, False),
    "Event": (EVENT_CODES, False),
    "Equipment": (EQUIPMENT_CODES, False),
    "Tested": (TESTED_CODES, True),
    "Sanctioned": (SANCTIONED_CODES, False),
}

# Columns whose exactly-empty text means "no value" (NULL) when validating:
# the optional numbers, Place and Tested.
EMPTY_AS_NULL_FIELDS = (
    ["Age", "BodyweightKg"]
    + SIGNED_NUMBER_FIELDS[1:]
    + ["TotalKg", "Place", "Dots", "Wilks", "Glossbrenner", "Goodlift", "Tested"]
)

# A plain decimal number, optionally signed, with an optional exponent and
# surrounding white space. NaN, inf, hex and suffixed literals do not match.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer rank: optionally signed digits, nothing else, not even a line break.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# The only accepted date layout.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# Fixed names used by the pipeline's tables and events.
SOURCE_SYSTEM = "results_feed"
RAW_TABLE = "raw.meet_results_raw"
INGEST_PRODUCER = "results_ingest"
NEW_FILE_EVENT = "new_file"
LANDING_DATASET = "meet_results"


class DatasetSpec:
    """The shape of one snapshot dataset: raw column names in file order (the
    order row_hash is computed in) and the cleansed name of each, plus the
    audit constants written with cleansed rows."""

    def __init__(self, source_columns: list[str], cleansed_names: dict[str, str],
                 source_system: str, source_table: str):
        self.source_columns = list(source_columns)
        self.cleansed_names = dict(cleansed_names)
        self.source_system = source_system
        self.source_table = source_table

    @property
    def cleansed_columns(self) -> list[str]:
        return [self.cleansed_names[c] for c in self.source_columns]


# The powerlifting results feed: 42 lower-cased header columns.
RESULTS = DatasetSpec(
    RAW_COLUMNS,
    {h.lower(): CLEANSED_NAMES[h] for h in SOURCE_HEADER},
    SOURCE_SYSTEM,
    RAW_TABLE,
)
