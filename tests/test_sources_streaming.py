"""Readers, manifest, ingest and the revising share stream on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import re
import subprocess
import sys
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.quality import QualityCheckError
from wayfare.plans import survey_2018 as s18
from wayfare.sources import manifest
from wayfare.sources.tables import LEGS_2018, SCHEMAS, TRIPS_2018
from wayfare.streaming import ingest, modal_share

SCHEMA = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("B", T.StringType()),
                       T.StructField("C", T.DoubleType())])


def _xlsx(path, sheet, rows, shared=None):
    """A tiny workbook (made up for the test): one sheet, optional shared strings."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):  # shared string index
            return f'<c r="{ref}" t="s"><v>{v[0]}</v></c>'
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r)) + "</row>"
        for i, r in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   f'2006/relationships"><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        if shared:
            sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sis}</sst>")


def test_manifest_counts_empty_file_as_present(spark, tmp_path):
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "a.csv").write_text("x")
    (tmp_path / "d" / "empty.csv").write_text("")
    rows = {r[0]: (r[1], r[2]) for r in manifest.source_manifest(
        spark, str(tmp_path / "d"), ["a.csv", "empty.csv", "A.CSV", "none.csv"]).collect()}
    assert rows == {"a.csv": (True, 1), "empty.csv": (True, 0), "A.CSV": (False, None), "none.csv": (False, None)}
    with pytest.raises(manifest.MissingInputError, match="A.CSV"):
        manifest.source_manifest(spark, str(tmp_path / "d"), ["a.csv", "A.CSV", "none.csv"], strict=True)


def _ts(day, hour=0):
    return dt.datetime(2018, 1, day, hour, tzinfo=dt.timezone.utc)


def test_ingest_lands_each_row_once(spark, tmp_path):
    rows = [(1, _ts(1)), (1, _ts(1)), (2, _ts(2)), (3, _ts(5)), (4, _ts(9))]
    src = spark.createDataFrame(rows, "k long, collected_at timestamp")
    landing = str(tmp_path / "landing")
    def cut(d):
        return int(_ts(d).timestamp() * 1e6)

    ingest.ingest_run(spark, src, landing, cut(2))
    ingest.ingest_run(spark, src, landing, cut(2))  # a rerun of the same cut-off adds nothing
    ingest.ingest_run(spark, src, landing, cut(9))
    out = spark.read.parquet(landing)
    assert sorted(r["k"] for r in out.collect()) == [1, 1, 2, 3, 4]
    assert out.where(F.col("k") == 3).first()["ingest_cutoff"] == _ts(9).replace(tzinfo=None)


def test_share_stream_revises_on_late_rows(spark, tmp_path):
    area = ["75", "92"]
    def trip(i, nd, orh, ordep, mode, ts):
        return (i, 1, nd, "75", 1, 10.0, ordep, orh, "75", 600.0, 1.0, mode, ts)

    t0 = [trip(1, 1, 480.0, "75", "A1_TC", _ts(1)), trip(2, 1, 480.0, "75", "A7_Marche", _ts(1))]
    l0 = [(1, 1, 1, 1, "B21", _ts(1)), (1, 1, 1, 2, "B12", _ts(1))]
    # late: person 2 gets a trip with a missing time (drops them); person 1 gets a late leg
    t1 = [trip(2, 2, None, "75", "A7_Marche", _ts(20))]
    l1 = [(1, 1, 1, 3, "B21", _ts(20))]
    handler = modal_share.ModalShareStream(str(tmp_path / "state"), area)

    def batch(trips, legs):
        return modal_share.tagged_union(
            spark.createDataFrame(trips, SCHEMAS[TRIPS_2018]), spark.createDataFrame(legs, SCHEMAS[LEGS_2018]))

    handler.handle(batch(t0, l0), 0)
    first = {(r[0], r[1]): r[2] for r in modal_share.current_report(spark, str(tmp_path / "state")).collect()}
    assert first[("MS_intermode_5", "car_pt")] == 10.0 and first[("MS_mode_5", "walk")] == 10.0
    handler.handle(batch(t1, l1), 1)
    handler.handle(batch(t1, l1), 1)  # a replayed batch changes nothing
    final = modal_share.current_report(spark, str(tmp_path / "state"))
    expected = s18.modal_share(*_batch_tables(spark, t0 + t1, l0 + l1, area))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expected.collect())


def test_share_stream_leaves_the_history_of_other_persons_where_it_is(spark, tmp_path, monkeypatch):
    def rows(ids, nd):
        trips = [(i, 1, nd, "75", 1, 10.0, "75", 480.0, "75", 600.0, 1.0, "A1_TC", _ts(nd)) for i in ids]
        legs = [(i, 1, nd, 1, "B21", _ts(nd)) for i in ids]
        return trips, legs

    plans, contributions = [], modal_share.person_contributions

    def watched(trips, legs, area):
        plans.append(legs._jdf.queryExecution().executedPlan().toString())
        return contributions(trips, legs, area)

    monkeypatch.setattr(modal_share, "person_contributions", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # below the size of a batch
    batches = [rows(range(3000), 1), rows(range(2999, 6000), 2)]  # one person returns
    handler = modal_share.ModalShareStream(str(tmp_path / "state"), ["75"])
    try:
        for number, (trips, legs) in enumerate(batches):
            handler.handle(modal_share.tagged_union(
                spark.createDataFrame(trips, SCHEMAS[TRIPS_2018]), spark.createDataFrame(legs, SCHEMAS[LEGS_2018])), number)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = plans[1].split("InMemoryRelation")[0]  # what follows is how the returning persons were found
    assert "BroadcastHashJoin" in joins and "SortMergeJoin" not in joins
    got = {(r[0], r[1]): r[2] for r in modal_share.current_report(spark, str(tmp_path / "state")).collect()}
    assert got[("MS_mode_5", "pt")] == 60010.0


def _batch_tables(spark, trips, legs, area):
    clean = s18.clean_survey(spark.createDataFrame(trips, SCHEMAS[TRIPS_2018]),
                             spark.createDataFrame(legs, SCHEMAS[LEGS_2018]))
    f = s18.filter_survey(clean, area)
    return f.trips, f.legs


def test_incremental_ingest_round_trip(spark, data_root):
    from wayfare.sources import tables

    folder = f"{data_root}/sf0.001"
    landed = ingest.incremental_survey_ingest(spark, folder, runs=4)
    again = ingest.incremental_survey_ingest(spark, folder, runs=4)
    raw = tables.trips_2018(spark, folder)
    assert landed.count() == again.count() == raw.count()
    assert landed.drop("ingest_cutoff").exceptAll(raw).count() == 0
    assert raw.exceptAll(landed.drop("ingest_cutoff")).count() == 0
    late = landed.where(F.col("collected_at") > F.col("ingest_cutoff")).count()
    assert late == 0


@pytest.mark.parametrize("order", [("trips", "legs"), ("legs", "trips"), ("outside", "trips", "legs")])
def test_share_stream_takes_batches_of_one_kind(spark, tmp_path, order):
    def trip(i, mode, ordep="75"):
        return (i, 1, 1, "75", 1, 10.0, ordep, 480.0, "75", 600.0, 1.0, mode, _ts(1))

    trips, legs = [trip(1, "A1_TC"), trip(2, "A7_Marche")], [(1, 1, 1, 1, "B21", _ts(1)), (1, 1, 1, 2, "B12", _ts(1))]
    outside = [trip(3, "A1_TC", "60")]  # its person is excluded
    handler = modal_share.ModalShareStream(str(tmp_path / "state"), ["75", "92"])
    for number, kind in enumerate(order):
        handler.handle(modal_share.tagged_union(
            spark.createDataFrame({"trips": trips, "outside": outside}.get(kind, []), SCHEMAS[TRIPS_2018]),
            spark.createDataFrame(legs if kind == "legs" else [], SCHEMAS[LEGS_2018])), number)
    got = modal_share.current_report(spark, str(tmp_path / "state")).collect()
    expected = s18.modal_share(*_batch_tables(spark, trips, legs, ["75", "92"])).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_strict_contract_check_passes_on_clean_output(spark, data_root):
    report = s18.contract_check_2018(spark, f"{data_root}/sf0.001")
    if report.where("violations > 0").count():
        with pytest.raises(QualityCheckError):
            s18.contract_check_2018(spark, f"{data_root}/sf0.001", strict=True)
    else:
        assert s18.contract_check_2018(spark, f"{data_root}/sf0.001", strict=True).count() == report.count()
