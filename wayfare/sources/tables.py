"""Typed access to the raw survey tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``.  Columns are selected by name and
cast to the declared types, and floating-point NaN becomes NULL, so the jobs see
one notion of a missing value.  Selecting by name keeps Parquet column pruning
and filter push-down intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPS_2018 = "hts_trips_2018"
LEGS_2018 = "hts_legs_2018"
HOUSEHOLDS_2010 = "hts_households_2010"
PERSONS_2010 = "hts_persons_2010"
TRIPS_2010 = "hts_trips_2010"
ZONE_REGISTRY = "iris_registry"

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    TRIPS_2018: T.StructType([
        T.StructField("IDENT", _L), T.StructField("NP", _I), T.StructField("ND", _I),
        T.StructField("RESDEP", _S), T.StructField("INTERNE_IDF", _I), T.StructField("POIDS", _D),
        T.StructField("ORDEP", _S), T.StructField("ORHOR", _D), T.StructField("DESTDEP", _S),
        T.StructField("DESTHOR", _D), T.StructField("DPORTEE", _D), T.StructField("MODP_H7", _S),
        T.StructField("collected_at", _TS),
    ]),
    LEGS_2018: T.StructType([
        T.StructField("IDENT", _L), T.StructField("NP", _I), T.StructField("ND", _I),
        T.StructField("NT", _I), T.StructField("MOYEN", _S), T.StructField("collected_at", _TS),
    ]),
    HOUSEHOLDS_2010: T.StructType([
        T.StructField("NQUEST", _L), T.StructField("RESDEP", _S), T.StructField("RESCOMM", _S),
        T.StructField("POIDSM", _D), T.StructField("NB_VELO", _I), T.StructField("NB_VD", _I),
        T.StructField("NB_2RM", _I), T.StructField("REVENU", _I), T.StructField("MNP", _I),
    ]),
    PERSONS_2010: T.StructType([
        T.StructField("NQUEST", _L), T.StructField("NP", _I), T.StructField("RESDEP", _S),
        T.StructField("POIDSP", _D), T.StructField("SEXE", _I), T.StructField("AGE", _I),
        T.StructField("PERMVP", _I), T.StructField("PERM2RM", _I), T.StructField("ABONTC", _I),
        T.StructField("OCCP", _I), T.StructField("NBDEPL", _I), T.StructField("CS8", _I),
    ]),
    TRIPS_2010: T.StructType([
        T.StructField("NQUEST", _L), T.StructField("NP", _I), T.StructField("ND", _I),
        T.StructField("ORDEP", _S), T.StructField("DESTDEP", _S), T.StructField("ORCOMM", _S),
        T.StructField("DESTCOMM", _S), T.StructField("ORH", _I), T.StructField("ORM", _I),
        T.StructField("DESTH", _I), T.StructField("DESTM", _I), T.StructField("DPORTEE", _D),
        T.StructField("MODP_H7", _I), T.StructField("ORMOT_H9", _I), T.StructField("DESTMOT_H9", _I),
    ]),
    ZONE_REGISTRY: T.StructType([
        T.StructField("CODE_IRIS", _S), T.StructField("DEPCOM", _S), T.StructField("DEP", _S),
        T.StructField("REG", _I),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast them, and turn NaN into NULL."""
    out = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw survey table by name, typed as declared in ``SCHEMAS``."""
    return conform(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def trips_2018(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS_2018)


def legs_2018(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGS_2018)


def households_2010(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOUSEHOLDS_2010)


def persons_2010(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PERSONS_2010)


def trips_2010(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIPS_2010)


def zone_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONE_REGISTRY)
