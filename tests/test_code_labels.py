"""Every code and the label it must get, written out: a changed or missing entry of a code table fails here."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.functions import scalars as S

# Main mode of a recent trip: code, label among seven, label among five.
TRIP_MODES = """
A1_TC|pt|pt
A2_Voiture conducteur|car|car
A3_Voiture passger|car_passenger|car_passenger
A4_2RM|2RM|car
A5_Vélo|bike|bike
A6_Autres|other|pt
A7_Marche|walk|walk
a1_tc|other|pt
A5_Vélo|other|pt
|other|pt
"""

# Means of transport of a leg: code, label among seven, label among five.
LEG_MODES = """
B11|pt|pt
B12|pt|pt
B13|pt|pt
B14|pt|pt
B15|pt|pt
B21|car|car
B22|car_passenger|car_passenger
B31|2RM|car
B32|2RM|car
B40|bike|bike
B51|other|pt
B511|other|pt
B512|other|pt
B513|other|pt
B52|other|pt
B521|outside|outside
B522|outside|outside
B523|other|pt
B524|outside|outside
B525|pt|pt
B526|pt|pt
B527|pt|pt
B528|pt|pt
B529|outside|outside
B61|walk|walk
B611|walk|walk
B614|walk|walk
B615|walk|walk
B616,SKATEBOARD|walk|walk
B62|walk|walk
B621|walk|walk
B622|walk|walk
B999|other|pt
b12|other|pt
|other|pt
"""

OLDER_TRIP_MODES = {1: "pt", 2: "car", 3: "car_passenger", 4: "car", 5: "bike", 6: "pt", 7: "walk", 8: "pt", 9: "pt", None: "pt"}
PURPOSES = {1: "home", 2: "work", 3: "work", 4: "education", 5: "shop", 6: "other", 7: "other", 8: "leisure", 9: "other", None: "other"}


def rows(text: str) -> list[tuple]:
    return [tuple(line.split("|")) for line in text.strip().split("\n")]


def test_recent_trip_modes(spark):
    want = rows(TRIP_MODES)
    df = spark.createDataFrame([(code or None,) for code, *_ in want], "c string")
    assert [tuple(r) for r in df.select(F.coalesce("c", F.lit("")), S.trip_mode_7_2018("c"), S.trip_mode_5_2018("c")).collect()] == want


def test_leg_modes(spark):
    want = rows(LEG_MODES)
    df = spark.createDataFrame([(code or None,) for code, *_ in want], "c string")
    assert [tuple(r) for r in df.select(F.coalesce("c", F.lit("")), S.leg_mode_7_2018("c"), S.leg_mode_5_2018("c")).collect()] == want


def test_older_modes_and_purposes(spark):
    df = spark.createDataFrame([(code,) for code in OLDER_TRIP_MODES], "c int")
    assert {r[0]: r[1] for r in df.select("c", S.trip_mode_2010("c")).collect()} == OLDER_TRIP_MODES
    assert {r[0]: r[1] for r in df.select("c", S.purpose_2010("c")).collect()} == PURPOSES
