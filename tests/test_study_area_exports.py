"""Exports and samples of two study areas stay apart, and landing follows its tables."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F
from wayfare.plans import survey_2018 as s18
from wayfare.plans.stages import StageStore
from wayfare.sources import tables
from wayfare.streaming.ingest import incremental_survey_ingest


def test_each_study_area_has_its_own_export(spark, data_root):
    folder, store = f"{data_root}/sf0.001", StageStore.for_session(spark)
    areas = [{}, {"departments": ("75", "92")}]
    tables_of = [s18.legs_with_trips_export(spark, folder, **a) for a in areas]
    for area, table in zip(areas, tables_of):
        path = f"{store.root}/exports/legs_with_trips/{s18.survey_name(spark, folder, **area)}"
        read = spark.read.option("header", "true").option("sep", ";").csv(path)
        assert read.columns == table.columns
        as_text = table.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in table.columns])
        assert sorted(map(tuple, read.fillna("").collect())) == sorted(map(tuple, as_text.collect()))
    assert 0 < tables_of[1].count() < tables_of[0].count()


def test_changed_and_empty_tables_land_anew(spark, tmp_path, caplog):
    folder = str(tmp_path)

    def write(day: int, rows: int) -> None:
        for name in (tables.TRIPS_2018, tables.LEGS_2018):
            df = spark.range(rows).select(F.col("id").alias("IDENT"), F.expr(f"timestamp'2020-01-{day:02d}'").alias("collected_at"))
            schema = tables.SCHEMAS[name]
            missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
            tables.conform(df.withColumns(missing), schema).write.mode("append").parquet(tables.table_path(folder, name))

    write(5, 0)
    assert incremental_survey_ingest(spark, folder).collect() == []
    write(5, 3)
    assert incremental_survey_ingest(spark, folder).count() == incremental_survey_ingest(spark, folder, delivery="spring").count() == 3
    write(2, 4)
    assert incremental_survey_ingest(spark, folder).count() == 7
    with caplog.at_level(logging.WARNING):
        assert incremental_survey_ingest(spark, folder, delivery="spring").count() == 3
    assert "4 rows of trips" in caplog.text
