"""Validation rules, one case per rule, and the row-hash laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions import rules as R
from ironledger.functions.hashing import row_hash
from ironledger.operators.landed_files import checked, record_field

# An invented, valid results record: the example values of the contract.
BASE = {
    "Name": "Lifter 1", "Sex": "F", "Event": "SBD", "Equipment": "Raw", "Age": "27.5",
    "AgeClass": "24-34", "BirthYearClass": "24-39", "Division": "Open", "BodyweightKg": "86.2",
    "WeightClassKg": "84+", "Squat1Kg": "140", "Squat2Kg": "150", "Squat3Kg": "-155", "Squat4Kg": "",
    "Best3SquatKg": "150", "Bench1Kg": "80", "Bench2Kg": "85", "Bench3Kg": "-90", "Bench4Kg": "",
    "Best3BenchKg": "85", "Deadlift1Kg": "160", "Deadlift2Kg": "170", "Deadlift3Kg": "180",
    "Deadlift4Kg": "", "Best3DeadliftKg": "180", "TotalKg": "415", "Place": "1", "Dots": "382.1",
    "Wilks": "365.4", "Glossbrenner": "318.9", "Goodlift": "77.6", "Tested": "Yes", "Country": "USA",
    "State": "OH", "Federation": "FED", "ParentFederation": "", "Date": "2024-03-09",
    "MeetCountry": "USA", "MeetState": "OH", "MeetTown": "Dayton", "MeetName": "Spring Open",
    "Sanctioned": "Yes",
}

CASES = [
    ({}, []),
    ({"Name": "", "Age": "", "Tested": ""}, []),
    ({"Sex": "Mx", "Place": "DQ"}, []),
    ({"BodyweightKg": "-1", "Place": "-1", "TotalKg": "0"}, []),
    ({"Sex": "m"}, [("Sex", "enum")]),
    ({"Event": "BS"}, [("Event", "enum")]),
    ({"Equipment": "Sleeves"}, [("Equipment", "enum")]),
    ({"Sanctioned": ""}, [("Sanctioned", "enum")]),
    ({"Age": "-1"}, [("Age", "non_negative")]),
    ({"Squat1Kg": "abc"}, [("Squat1Kg", "float")]),
    ({"Squat1Kg": "1d"}, [("Squat1Kg", "float")]),
    ({"Squat1Kg": "NaN"}, [("Squat1Kg", "float")]),
    ({"Place": ""}, [("Place", "int_or_code")]),
    ({"Place": "1.5"}, [("Place", "int_or_code")]),
    ({"Place": "XX"}, [("Place", "int_or_code")]),
    ({"Date": ""}, [("Date", "date")]),
    ({"Date": "2020-02-30"}, [("Date", "date")]),
    ({"Sex": "m", "Age": "-1"}, [("Sex", "enum"), ("Age", "non_negative")]),
]


@pytest.mark.parametrize("change,errors", CASES, ids=[str(c[0]) for c in CASES])
def test_rule_case(spark, change, errors):
    fields = [{**BASE, **change}[h] for h in S.SOURCE_HEADER]
    df = spark.createDataFrame([(fields,)], "fields array<string>")
    row = df.select(R.rule_errors(record_field).alias("e"), R.error_count(record_field).alias("n")).first()
    assert [(e["field"], e["rule"]) for e in row["e"]] == errors
    assert row["n"] == len(errors)


def test_wrong_width_is_one_field_count_error(spark):
    fields = [BASE[h] for h in S.SOURCE_HEADER][:41]
    df = spark.createDataFrame([(fields, 41)], "fields array<string>, field_count int")
    row = checked(df).first()
    assert row["error_count"] == 1 and row["valid"] is False


def test_hash_laws(spark):
    df = spark.createDataFrame(
        [("a", None, "c"), ("a", "", "c")], "x string, y string, z string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    assert hashes == ["73204cda9ca18e6544492229524190eb29bfdd7e81f3590b8bbc09cda6e19bfd"] * 2
    df2 = spark.createDataFrame([("a:b", "c"), ("a", "b:c")], "x string, y string")
    hashes2 = [r[0] for r in df2.select(row_hash(["x", "y"])).collect()]
    assert hashes2 == ["b0ee04f880c4ff4261479e2e7822b7410aee4c7159f4185ad5b0d88a312b495e"] * 2


def test_case_space_and_unicode_form_change_the_hash(spark):
    values = [("Raw",), ("raw",), (" Raw",), ("Jos\u00e9",), ("Jose\u0301",)]
    df = spark.createDataFrame(values, "x string")
    assert df.select(row_hash(["x"]).alias("h")).distinct().count() == len(values)


def test_number_text(spark):
    cases = {"1": True, "-1.5": True, ".5": True, "1.": True, "1e5": True, " 2 ": True,
             "1d": False, "NaN": False, "inf": False, "0x10": False, "": False, "abc": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", R.is_number_text(F.col("v"))).collect()}
    assert got == cases


def test_unambiguous_hash_tells_null_from_empty(spark):
    from ironledger.functions.hashing import unambiguous_row_hash

    df = spark.createDataFrame([("a", None), ("a", ""), ("a:b", None)], "x string, y string")
    assert df.select(unambiguous_row_hash(["x", "y"]).alias("h")).distinct().count() == 3
