"""Hand-checkable cases for the recent edition's rules, on small tables built here.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfare.functions import scalars as S
from wayfare.plans import survey_2018 as s18
from wayfare.sources.tables import SCHEMAS, TRIPS_2018, LEGS_2018, ZONE_REGISTRY

AREA = ["75", "77", "78", "91", "92", "93", "94", "95"]

# (IDENT, NP, ND, RESDEP, POIDS, ORDEP, DESTDEP, ORHOR, DESTHOR, MODP_H7, legs in NT order)
GOLDEN = [
    (1, 1, 1, "75113", 10.0, "75.0", "92", 480.0, 510.0, "A1_TC", ["B21", "B616,SKATEBOARD", "B12"]),
    (1, 1, 2, "75113", 10.0, "92", "75", 1080.0, 1120.0, "A1_TC", ["B21", "B11", "B21"]),
    (1, 2, 1, "75113", 20.0, "75", "75", 500.0, 520.0, "A4_2RM", ["B32", "B511"]),
    (2, 1, 1, "78", 40.0, "78", "78", 600.0, 610.0, "A7_Marche", []),
    (2, 2, 1, "78", 20.0, "78", "91", 1450.0, 1470.0, "A6_Autres", ["B22", "B14"]),
    (2, 3, 1, "78", None, "78", "78", 700.0, 720.0, "A5_Vélo", ["B40"]),
    (3, 1, 1, "92", 5.0, "92", "92", None, 500.0, "A1_TC", []),
    (3, 1, 2, "92", 5.0, "92", "92", 600.0, 620.0, "A1_TC", ["B12"]),
    (4, 1, 1, "93", 5.0, "93", "93", 480.0, 490.0, "A7_Marche", ["B611"]),
    (4, 1, 2, "93", 5.0, "93", None, 600.0, 660.0, "A1_TC", []),
    (5, 1, 1, "60", 5.0, "75", "75", 480.0, 490.0, "A7_Marche", []),
]


@pytest.fixture(scope="module")
def golden(spark):
    trips = spark.createDataFrame(
        [(i, p, d, r, 1, w, o, oh, de, dh, 1.0, m, None) for i, p, d, r, w, o, de, oh, dh, m, _ in GOLDEN],
        SCHEMAS[TRIPS_2018],
    )
    legs_rows = [(i, p, d, nt + 1, code, None) for i, p, d, *_, legs in GOLDEN for nt, code in enumerate(legs)]
    legs_rows.append((9, 1, 1, 1, "B21", None))  # a leg whose trip does not exist
    legs = spark.createDataFrame(legs_rows, SCHEMAS[LEGS_2018])
    clean = s18.clean_survey(trips, legs)
    return s18.filter_survey(clean, AREA)


def test_golden_modal_shares(golden):
    report = s18.modal_share(golden.trips, golden.legs)
    got = {(r["modal_share_id"], r["mode"]): (r["nb_trips_W"], r["percentage"]) for r in report.collect()}
    expected = {
        "MS_mode_5": {"bike": 0, "car": 20, "pt": 40, "walk": 40},
        "MS_intermode_5": {"bike": 0, "car_pt": 30, "pt": 20, "pt_car": 10, "walk": 40},
        "MS_mode_7": {"2RM": 20, "bike": 0, "other": 20, "pt": 20, "walk": 40},
        "MS_intermode_7": {"2RM": 20, "bike": 0, "car_pt": 10, "other": 20, "pt_car": 10, "walk": 40},
    }
    want = {(b, m): float(v) for b, labels in expected.items() for m, v in labels.items()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key][0] == pytest.approx(value)
        assert got[key][1] == pytest.approx(value)


def test_golden_report_order(golden):
    rows = [(r["modal_share_id"], r["mode"]) for r in s18.modal_share(golden.trips, golden.legs).collect()]
    blocks = [b for b, _ in rows]
    assert blocks == sorted(blocks, key=["MS_mode_5", "MS_intermode_5", "MS_mode_7", "MS_intermode_7"].index)
    for b in set(blocks):
        labels = [m for bb, m in rows if bb == b]
        assert labels == sorted(labels)


def test_persons_wholly_kept_or_dropped(golden):
    kept = {r["egt_household_person_id"] for r in golden.persons.collect()}
    assert kept == {"1_1", "1_2", "2_1", "2_2", "2_3"}
    trip_persons = {r[0] for r in golden.trips.select("egt_household_person_id").distinct().collect()}
    assert trip_persons == kept


def test_signature_masks_before_matching(golden):
    sig = {(r["egt_trip_id"], r["person_id"]): (r["signature_5"], r["signature_7"])
           for r in s18.trip_signatures(golden.legs).collect()}
    values = set(sig.values())
    assert ("carpt", "carpt") in values  # car, walk, pt
    assert ("carptcar", "carptcar") in values
    assert ("carpt", "") in values  # scooter then taxi: car_pt only in the coarse scheme
    assert ("pt", "pt") in values  # passenger then pt: not intermodal


def test_orphan_leg_of_unknown_person_is_dropped(golden):
    assert golden.legs.where(F.col("egt_household_id") == 9).count() == 0


def test_recode_is_exact_match(spark):
    df = spark.createDataFrame(
        [("A5_Vélo",), ("A5_Vélo",), ("a1_tc",), ("A1_TC ",), (None,), ("A6_Autres",)], "m string"
    )
    got = [tuple(r) for r in df.select(S.trip_mode_5_2018("m"), S.trip_mode_7_2018("m")).collect()]
    assert got == [("bike", "bike")] + [("pt", "other")] * 5


def test_leg_codes_strip_free_text_only(spark):
    df = spark.createDataFrame([("B616,TROTTINETTE ÉLECTRIQUE",), (" B14",), ("b12",), ("B31",), (None,), ("",)],
                               "m string")
    got = [tuple(r) for r in df.select(S.leg_mode_7_2018("m"), S.leg_mode_5_2018("m")).collect()]
    assert got == [("walk", "walk"), ("other", "pt"), ("other", "pt"), ("2RM", "car"), ("other", "pt"), ("other", "pt")]


def test_zone_codes(spark):
    df = spark.createDataFrame([("75.0", "75113"), ("#VALUE!", "2A"), (None, None), ("", "")], "o string, r string")
    got = [tuple(r) for r in df.select(S.zone_code("o"), S.code_prefix("r")).collect()]
    assert got == [("75", "75"), ("#VALUE!", "2A"), (None, None), ("", "")]


def test_missing_code_is_outside(spark):
    df = spark.createDataFrame([("75",), (None,), ("60",)], "d string")
    assert [r[0] for r in df.select(S.is_outside("d", AREA)).collect()] == [False, True, True]


def test_zone_selection_keeps_text_codes(spark):
    reg = spark.createDataFrame(
        [("011010101", "01101", "01", 84), ("2A0040101", "2A004", "2A", 94), ("751010101", "75101", "75", 11)],
        SCHEMAS[ZONE_REGISTRY],
    )
    zones = s18.select_zones(s18.standardize_zones(reg), regions=[84, 94], departments=["01", "2A"])
    assert sorted(r["departement_id"] for r in zones.collect()) == ["01", "2A"]
    assert s18.study_area(s18.select_zones(s18.standardize_zones(reg))) == ["75"]
    with pytest.raises(ValueError):
        s18.study_area(s18.select_zones(s18.standardize_zones(reg), regions=[84]))
