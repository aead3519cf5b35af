"""Data-quality views of the delivered tables.

The applicant lists repeat applicants across lists and years and sometimes
deliver the same row twice; charge rows spell one district in several ways.
These views size both problems before any report groups by those columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.plans.admissions import ALL_COLUMNS

# Accented capitals and small letters of Spanish text, and their plain forms.
ACCENTED = "ÁÉÍÓÚÜÑáéíóúüñ"
PLAIN = "AEIOUUNaeiouun"


def applicant_repeat_deliveries(p: DataFrame) -> DataFrame:
    """Applicants (uuid) delivered more than once.

    Per uuid with more than one row: ``filas`` rows, ``listas`` distinct cut-off
    dates, ``anios`` the sorted distinct application years, and
    ``copias_exactas`` the rows that repeat another row of the uuid in every
    column.  Whole rows are first counted per distinct row (NULLs equal), so
    each uuid is reduced before its statistics are taken.
    """
    copies = p.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    per = copies.groupBy("uuid").agg(
        F.sum("_k").alias("filas"),
        F.count_distinct("fecha_corte").alias("listas"),
        F.sort_array(F.collect_set("annio_postulacion")).alias("anios"),
        (F.sum("_k") - F.count(F.lit(1))).alias("copias_exactas"),
    )
    return per.where(F.col("filas") > 1).orderBy(F.desc("filas"), "uuid")


def normalized_name(col) -> "F.Column":
    """Upper case, plain letters, single inner spaces, no outer spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.upper(F.translate(F.regexp_replace(c, r"\p{M}", ""), ACCENTED, PLAIN)), r"\s+", " "))


def district_name_variants(c: DataFrame) -> DataFrame:
    """Stored district texts grouped under one normalized name.

    One row per stored text (NULL excluded): ``distrito_normalizado``,
    ``distrito``, ``filas`` its rows, ``filas_normalizado`` the rows of all
    texts with that normalized name, and ``variantes`` how many stored texts
    share it.  The window runs over the per-text counts, not over the rows.
    """
    counts = (
        c.where(F.col("distrito").isNotNull())
        .groupBy("distrito")
        .agg(F.count(F.lit(1)).alias("filas"))
        .withColumn("distrito_normalizado", normalized_name("distrito"))
    )
    w = Window.partitionBy("distrito_normalizado")
    return counts.select(
        "distrito_normalizado",
        "distrito",
        "filas",
        F.sum("filas").over(w).alias("filas_normalizado"),
        F.count(F.lit(1)).over(w).alias("variantes"),
    ).orderBy(F.desc("filas_normalizado"), F.desc("filas"), "distrito")


def _plain_number(value: Column) -> Column:
    """A double's shortest text without exponent and with at least one decimal place."""
    text = value.cast("string")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([\d.]+)E", 1), r"\.0?$|\.", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    whole = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.coalesce(F.nullif(F.substring(digits, power + 2, F.length(digits)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(F.when(value < 0, "-").otherwise(""), F.when(power >= 0, whole).otherwise(small))
    return F.when(value == 0, "0.0").when(power.isNotNull(), plain).otherwise(text)


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, gaps, distinct values, extremes and commonest value of every column, also of empty tables.

    Values are counted once per column and value before anything else, so a
    frequent value is one row from then on.  Numbers are compared by size, texts by code point.
    """
    profiles = []
    for table, df in tables.items():
        kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        cell = lambda c: F.struct(
            F.lit(c).alias("columna"),
            (F.lit(None) if kinds[c] == "string" else F.col(c)).cast("double").alias("number"),
            (F.col(c) if kinds[c] == "string" else F.lit(None)).cast("string").alias("text"))
        counts = df.select(F.explode(F.array(*map(cell, kinds))).alias("_c")).groupBy("_c.columna", "_c.number", "_c.text").agg(
            F.count(F.lit(1)).alias("n"))
        value = F.when(F.col("number").isNotNull() | F.col("text").isNotNull(), F.struct("number", "text"))
        found = counts.withColumn("value", value).groupBy("columna").agg(
            F.sum("n").alias("filas"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulos"),
            F.sum(F.when(F.col("text").rlike(r"(?U)^\s*$"), F.col("n")).otherwise(0)).alias("vacios"),
            F.count("value").alias("distintos"),
            F.min("value").alias("minimo"),
            F.max("value").alias("maximo"),
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("most"),
        )
        names = [F.struct(F.lit(table).alias("tabla"), F.lit(c).alias("columna"), F.lit(k).alias("tipo")) for c, k in kinds.items()]
        listed = df.sparkSession.range(1).select(F.inline(F.array(*names)))

        def as_text(v: Column) -> Column:
            number = v["number"]
            return F.coalesce(v["text"], F.when(F.col("tipo") == "double", _plain_number(number)).otherwise(number.cast("decimal(20,0)").cast("string")))

        profiles.append(listed.join(found, "columna", "left").select(
            "tabla", "columna", "tipo",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("filas", "nulos", "vacios", "distintos")],
            as_text(F.col("minimo")).alias("minimo"), as_text(F.col("maximo")).alias("maximo"),
            as_text(F.col("most.value")).alias("frecuente"), F.coalesce(-F.col("most.n"), F.lit(0)).alias("veces")))
    return reduce(DataFrame.unionByName, profiles)
