"""Jobs that clean, complete, publish and explain the applications.

Names are compared in tidy form (see ``padron.functions.text.tidied``), so
untidy deliveries of one name count together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.columns import classify
from padron.functions.text import tidied
from padron.operators.groups import lookup
from padron.operators.ranking import join_null_safe
from padron.plans.admissions import ALL_COLUMNS
from padron.session import written
from padron.sources.delimited import INTEGER_COLUMNS

APPLICATION_KEY = ("uuid", "annio_postulacion", "escuela", "modalidad")
PLACES = ("", "_origen", "_ie")
PLACE_NAMES = ("departamento", "provincia", "distrito")


def age_band(age: str = "edad") -> Column:
    """The age band of a row; NULL without an age."""
    a = F.col(age)
    return classify([(a < 18, "MENOR_18"), (a <= 22, "18_22"), (a <= 27, "23_27"), (a > 27, "MAYOR_27")])


def clean_applications(p: DataFrame) -> DataFrame:
    """One complete row per application (applicant, year, programme and route), merged from all its deliveries.

    Each column takes its value from the latest delivery that has one; among
    equally late ones the greatest value.  ``entregas`` counts the merged rows.
    """
    texts = [c for c in ALL_COLUMNS if c not in (*INTEGER_COLUMNS, "uuid")]
    rows = tidied(p, texts, empty_to_null=True)
    others = [c for c in ALL_COLUMNS if c not in (*APPLICATION_KEY, "fecha_corte")]
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("fecha_corte", F.col(c).alias("value")))).getField("value").alias(c) for c in others]
    merged = rows.groupBy(*APPLICATION_KEY).agg(F.max("fecha_corte").alias("fecha_corte"), *latest, F.count(F.lit(1)).alias("entregas"))
    return merged.select(*ALL_COLUMNS, "entregas")


def place_register(p: DataFrame) -> DataFrame:
    """The three names of each place code: the most frequent ones beside it in any of a row's three places.

    Ties go to the first name by code point.  Names are counted before they
    are compared, so the rows of a frequent code never meet in one task.
    """
    named = F.explode(F.array(*[
        F.struct(F.col(f"ubigeo{place}").alias("codigo"), F.lit(name).alias("kind"), F.col(name + place).alias("name"))
        for place in PLACES for name in PLACE_NAMES
    ]))
    seen = p.select(named.alias("_p")).select("_p.*").where("codigo IS NOT NULL").groupBy("codigo", "kind", "name").agg(
        F.count(F.lit(1)).alias("n"))
    # Counted as stored and then in tidy form, so that only different names are tidied.
    counts = tidied(seen, ["name"]).groupBy("codigo", "kind", "name").agg(F.sum("n").alias("n"))
    most = lambda kind: F.min(
        F.when((F.col("kind") == kind) & F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name"))).getField("name").alias(kind)
    return counts.groupBy("codigo").agg(*map(most, PLACE_NAMES))


def repair_applicant_places(p: DataFrame, register: DataFrame) -> DataFrame:
    """The applications with missing place names and codes filled from ``register``.

    A missing name is the register's name for the row's code; a missing code is
    the one whose three names are the row's names, if there is exactly one.
    All other cells stay as stored.  ``celdas_reparadas`` counts filled cells.
    """
    unique = register.groupBy(*PLACE_NAMES).agg(F.min("codigo").alias("_code"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")
    tidy = {f"_{name}{place}": F.col(name + place) for place in PLACES for name in PLACE_NAMES}
    rows = tidied(p.withColumns(tidy), list(tidy))
    filled: dict[str, Column] = {}
    for place in PLACES:
        by_code = register.select(F.col("codigo").alias(f"_at{place}"), *[F.col(n).alias(f"_known_{n}{place}") for n in PLACE_NAMES])
        rows = rows.join(by_code, F.col(f"ubigeo{place}") == F.col(f"_at{place}"), "left")
        by_name = unique.select(F.col("_code").alias(f"_code{place}"), *[F.col(n).alias(f"_is_{n}{place}") for n in PLACE_NAMES])
        rows = rows.join(by_name, [F.col(f"_{n}{place}") == F.col(f"_is_{n}{place}") for n in PLACE_NAMES], "left")
        filled |= {f"ubigeo{place}": F.col(f"_code{place}"), **{n + place: F.col(f"_known_{n}{place}") for n in PLACE_NAMES}}
    repaired = sum((F.when(F.col(c).isNull() & value.isNotNull(), 1).otherwise(0) for c, value in filled.items()), F.lit(0))
    return rows.select(
        *[F.coalesce(F.col(c), filled[c]).alias(c) if c in filled else c for c in ALL_COLUMNS], repaired.cast("int").alias("celdas_reparadas"))


def reapplication_paths(p: DataFrame) -> DataFrame:
    """Which programmes applicants choose when they apply again in a later year.

    Each applicant's programmes are gathered per year, a set no larger than the
    list of programmes, and paired with those of the next year with an application.
    """
    rows = tidied(p.where("annio_postulacion IS NOT NULL AND escuela IS NOT NULL").select("uuid", "annio_postulacion", "escuela"), ["escuela"])
    years = rows.groupBy("uuid", "annio_postulacion").agg(F.collect_set("escuela").alias("now"))
    after = Window.partitionBy("uuid").orderBy("annio_postulacion")
    steps = years.select(
        "uuid", "now", F.lead("now").over(after).alias("next"),
        (F.lead("annio_postulacion").over(after) - F.col("annio_postulacion")).alias("gap"),
    ).where("next IS NOT NULL")
    steps = steps.select("uuid", "gap", "next", F.explode("now").alias("escuela_anterior"))
    steps = steps.select("uuid", "gap", "escuela_anterior", F.explode("next").alias("escuela_siguiente"))
    pairs = steps.groupBy("escuela_anterior", "escuela_siguiente").agg(
        F.count(F.lit(1)).alias("pasos"), F.count_distinct("uuid").alias("postulantes"), F.avg("gap").alias("anios_promedio"))
    from_one = F.sum("pasos").over(Window.partitionBy("escuela_anterior"))
    return pairs.withColumn("pct_pasos", 100 * F.col("pasos") / from_one)


PUBLISHED_COLUMNS = (
    "fecha_corte", "annio_postulacion", "escuela", "modalidad", "pago", "idioma", "lee", "escribe", "habla", "tiene_discapacidad",
    "tipo_comunidad",
)


def publishable_applications(p: DataFrame, k: int = 5) -> DataFrame:
    """Applications with places as exact as at least ``k`` applicants of one age band and sex allow.

    Rows of groups with fewer applicants are grouped again by province, by
    region and by age band and sex alone; those still too few are withheld.
    After the first level the search only holds groups of fewer than ``k``
    applicants, at most one per district, age band and sex.
    """
    rows = tidied(p, [*PLACE_NAMES, "sexo"]).withColumn("rango_edad", age_band())
    group = [*PLACE_NAMES, "rango_edad", "sexo"]
    people = rows.select(*group, "uuid").distinct()
    sizes = written(people.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")
    released = sizes.where(F.col("_n") >= k).select(*group, F.lit("DISTRITO").alias("nivel"))
    left = written(join_null_safe(people, sizes.where(F.col("_n") < k), group).drop("_n"), "small-groups")
    for level, shown in (("PROVINCIA", 2), ("DEPARTAMENTO", 1), ("PAIS", 0)):
        wider = [*PLACE_NAMES[:shown], "rango_edad", "sexo"]
        left = written(join_null_safe(left, left.groupBy(*wider).agg(F.count_distinct("uuid").alias("_n")), wider), "wider-groups")
        released = released.unionByName(left.where(F.col("_n") >= k).select(*group).distinct().withColumn("nivel", F.lit(level)))
        left = left.where(F.col("_n") < k).drop("_n")
    shown_at = {"departamento": ("DISTRITO", "PROVINCIA", "DEPARTAMENTO"), "provincia": ("DISTRITO", "PROVINCIA"), "distrito": ("DISTRITO",)}
    return join_null_safe(rows, released, group).select(
        "nivel", *[F.when(F.col("nivel").isin(*levels), F.col(c)).alias(c) for c, levels in shown_at.items()],
        "rango_edad", "sexo", *PUBLISHED_COLUMNS)


PROFILE_COLUMNS = ("escuela", "modalidad", "departamento", "sexo", "idioma", "tipo_comunidad", "tiene_discapacidad", "rango_edad")


def _constant(key: str, table: Mapping, kind: str) -> Column:
    """The value of a small table for a column's value, NULL where it has none."""
    return lookup(F.col(key), table, None).cast(kind) if table else F.lit(None).cast(kind)


def common_applicant_profiles(p: DataFrame, min_pct: float = 1) -> DataFrame:
    """All combinations of two to eight characteristics that at least ``min_pct`` percent of the rows share.

    ``esperadas`` is the number of rows to expect if characteristics were
    independent.  A common combination has only common values, of which each
    column has at most ``100 / min_pct``; all others are blanked first, so the
    combinations are counted on a table that does not grow with the rows.
    """
    texts = [c for c in PROFILE_COLUMNS if c != "rango_edad"]
    rows = tidied(p, texts, empty_to_null=True).withColumn("rango_edad", age_band())
    counted = written(rows.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n")), "profiles")
    total = counted.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    enough = lambda n: n * 100 >= F.lit(min_pct) * total
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in PROFILE_COLUMNS]))
    single = counted.select(values.alias("_v"), "_n").where("_v.value IS NOT NULL").groupBy("_v.column", "_v.value").agg(F.sum("_n").alias("n"))
    common: dict[str, dict[str, int]] = {c: {} for c in PROFILE_COLUMNS}
    for column, value, n in single.where(enough(F.col("n"))).collect():
        common[column][value] = n
    rows_with = {c: _constant(c, common[c], "long") for c in PROFILE_COLUMNS}
    blanked = counted.select(*[F.when(rows_with[c].isNotNull(), F.col(c)).alias(c) for c in PROFILE_COLUMNS], "_n")
    blanked = blanked.groupBy(*PROFILE_COLUMNS).agg(F.sum("_n").alias("_n"))
    bit = {c: 1 << i for i, c in enumerate(PROFILE_COLUMNS)}
    gaps = sum((F.when(F.col(c).isNull(), bit[c]).otherwise(0) for c in PROFILE_COLUMNS), F.lit(0))
    choices = F.array(*[F.lit(m) for m in range(1 << len(bit)) if m.bit_count() >= 2])
    chosen = blanked.withColumn("_gaps", gaps).withColumn("_chosen", F.explode(F.filter(choices, lambda m: m.bitwiseAND(F.col("_gaps")) == 0)))
    profiles = chosen.select(*[F.when(F.col("_chosen").bitwiseAND(bit[c]) != 0, F.col(c)).alias(c) for c in PROFILE_COLUMNS], "_n")
    profiles = profiles.groupBy(*PROFILE_COLUMNS).agg(F.sum("_n").alias("filas")).where(enough(F.col("filas")))
    shares = [F.coalesce(rows_with[c] / F.lit(float(total or 1)), F.lit(1.0)) for c in PROFILE_COLUMNS]
    return profiles.withColumn("pct", 100 * F.col("filas") / F.lit(float(total or 1))).withColumn(
        "esperadas", reduce(mul, shares, F.lit(float(total)))).withColumn("relacion", F.col("filas") / F.col("esperadas"))


FEE_TEXTS = ("escuela", "modalidad", "departamento", "sexo")


def expected_fees(p: DataFrame) -> DataFrame:
    """Each paid fee beside the one expected for comparable applicants.

    The expectation is the least-squares fit of the fee by programme, route,
    region, sex and age.  Spark adds up the fit's equations exactly, in whole
    numbers; what reaches the driver is one number per pair of names (not of
    rows), where the equations are solved.
    """
    complete = " AND ".join(f"{c} IS NOT NULL" for c in (*FEE_TEXTS, "edad"))
    paid = tidied(p.where(f"pago > 0 AND {complete}").select("uuid", *FEE_TEXTS, "edad", "pago"), FEE_TEXTS)
    cells = paid.groupBy(*FEE_TEXTS, "edad").agg(F.count(F.lit(1)).alias("n"), F.sum("pago").alias("fees"))
    # One term per name with factor 1 and one for the age; the last is the fee itself, the equations' right side.
    term = lambda column, name, factor: F.struct(F.lit(column).alias("column"), name.alias("name"), factor.cast("decimal(19,0)").alias("x"))
    none = F.lit(None).cast("string")
    terms = [*[term(c, F.col(c), F.lit(1)) for c in FEE_TEXTS], term("edad", none, F.col("edad"))]
    left = cells.select("n", "fees", F.array(*terms).alias("terms")).select("n", "fees", "terms", F.explode("terms").alias("a"))
    right = F.concat(
        F.transform("terms", lambda t: F.struct(t["column"].alias("column"), t["name"].alias("name"), (t["x"] * F.col("n")).cast("decimal(38,0)").alias("x"))),
        F.array(F.struct(F.lit("pago").alias("column"), none.alias("name"), F.col("fees").cast("decimal(38,0)").alias("x"))))
    sums = left.select("a", F.explode(right).alias("b")).groupBy("a.column", "a.name", F.col("b.column").alias("column_b"), F.col("b.name").alias("name_b")).agg(
        F.sum((F.col("a.x") * F.col("b.x")).cast("decimal(38,0)")).alias("x")).collect()
    names = sorted({(r[0], r[1]) for r in sums}, key=str)
    place = {name: i for i, name in enumerate(names)}
    products, fees = np.zeros((len(names), len(names))), np.zeros(len(names))
    for column, name, column_b, name_b, x in sums:
        if column_b == "pago":
            fees[place[column, name]] = x
        else:
            products[place[column, name], place[column_b, name_b]] = x
    # Scaled to a unit diagonal, so that rare names weigh like frequent ones; the smallest solution is taken.
    scale = 1 / np.sqrt(np.maximum(np.diag(products), 1))
    effects = scale * np.linalg.lstsq(products * np.outer(scale, scale), fees * scale, rcond=1e-13)[0] if names else fees
    by_name = {c: {name: float(effects[i]) for (column, name), i in place.items() if column == c} for c in FEE_TEXTS}
    slope = float(effects[place["edad", None]]) if names else 0.0
    expected = sum((_constant(c, by_name[c], "double") for c in FEE_TEXTS), F.col("edad") * F.lit(slope))
    return paid.select("uuid", *FEE_TEXTS, "edad", "pago", expected.alias("pago_esperado"))
