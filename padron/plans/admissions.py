"""Analyses of university applications (table ``postulantes``).

Text is compared exactly as stored (case, spaces and accents matter), NULL
group keys form their own group, NULL join keys never match, and repeated rows
count each time.  "paid" means ``pago > 0``.  Every aggregate is a Spark
built-in, so it is computed partially on each partition before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.columns import classify, count_where, mean_where, rnd
from padron.operators.groups import lookup, share_of_total, shannon_diversity, stack_segments
from padron.operators.ranking import (
    join_null_safe, ntile_of, sorted_with_ties_in_input_order, with_row_numbers, with_tied_rows_before, with_value_ranks,
)
from padron.operators.stats import profile
from padron.session import written

ALL_COLUMNS = (
    "fecha_corte", "uuid", "annio_postulacion", "escuela", "modalidad", "ubigeo", "departamento",
    "provincia", "distrito", "ubigeo_origen", "departamento_origen", "provincia_origen",
    "distrito_origen", "ubigeo_ie", "departamento_ie", "provincia_ie", "distrito_ie", "sexo", "edad",
    "pago", "idioma", "lee", "escribe", "habla", "tiene_discapacidad", "tipo_comunidad", "comunidad",
)

# Literal values the reports test for, as stored in the table.
MALE, FEMALE = "MASCULINO", "FEMENINO"
YES, NO = "SI", "NO"
RURAL_TYPES = ("RURAL", "COMUNIDAD NATIVA")
MAIN_REGIONS = ("LIMA", "AREQUIPA", "CUSCO")

# Seats per programme for the competition report; any other programme has 50.
PROGRAMME_SEATS = {
    "INGENIERÍA CIVIL": 150,
    "INGENIERÍA AGRONÓMICA": 120,
    "INGENIERÍA DE ALIMENTOS": 80,
    "ECOTURISMO": 60,
    "ARQUITECTURA": 100,
}
DEFAULT_SEATS = 50


def _paid() -> Column:
    return F.col("pago") > 0


def _rows() -> Column:
    return F.count(F.lit(1))


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def _all_skills(value: str) -> Column:
    return _is("lee", value) & _is("escribe", value) & _is("habla", value)


# ---------------------------------------------------------------- projections

def applicant_profiles(p: DataFrame) -> DataFrame:
    """Id, programme, route, sex, age and region of every application."""
    return p.select("uuid", "escuela", "modalidad", "sexo", "edad", "departamento")


def applicant_fees(p: DataFrame) -> DataFrame:
    """Id, programme, route, fee and age of every application."""
    return p.select("uuid", "escuela", "modalidad", "pago", "edad")


def civil_engineering_fee_age_filter(
    p: DataFrame, programme: str = "INGENIERÍA CIVIL", min_fee: int = 100, ages: tuple[int, int] = (18, 25)
) -> DataFrame:
    """Applications to one programme with a fee above ``min_fee`` and age in ``ages``."""
    return p.where(
        (F.col("escuela") == programme) & (F.col("pago") > min_fee) & F.col("edad").between(*ages)
    ).select(*ALL_COLUMNS)


def women_without_disability_in_regions(p: DataFrame, regions: tuple[str, ...] = MAIN_REGIONS) -> DataFrame:
    """Programme, region and route of women without a disability in ``regions``."""
    return p.where(
        _is("sexo", FEMALE) & F.col("departamento").isin(*regions) & _is("tiene_discapacidad", NO)
    ).select("escuela", "departamento", "modalidad")


# ---------------------------------------------------------------- grouped counts

def count_by_programme_route_sex(p: DataFrame) -> DataFrame:
    """Applications per programme, route and sex (``cantidad`` descending)."""
    return (
        p.groupBy("escuela", "modalidad", "sexo").agg(_rows().alias("cantidad")).orderBy(F.desc("cantidad"))
    )


def fees_by_place_and_year(p: DataFrame) -> DataFrame:
    """Fees collected per region, province and year; NULL fees count as 0."""
    return (
        p.groupBy("departamento", "provincia", "annio_postulacion")
        .agg(F.sum(F.coalesce(F.col("pago"), F.lit(0))).cast("double").alias("suma_pagos"))
        .select("departamento", "provincia", F.col("annio_postulacion").alias("anio_postulacion"), "suma_pagos")
        .orderBy(F.desc("suma_pagos"))
    )


def grand_total_of_fees(by_place: DataFrame) -> DataFrame:
    """One row: the sum of all ``suma_pagos``."""
    return by_place.agg(F.sum("suma_pagos").alias("total_pagos"))


def origin_to_school_flows(p: DataFrame) -> DataFrame:
    """Applicants per origin district, school district and community type."""
    return (
        p.groupBy("distrito_origen", "distrito_ie", "tipo_comunidad")
        .agg(_rows().alias("cantidad"))
        .orderBy(F.desc("cantidad"))
    )


def literacy_by_sex_region(p: DataFrame) -> DataFrame:
    """Applicants who read, write and speak ('SI' exactly), per sex and region."""
    return (
        p.groupBy("sexo", "departamento")
        .agg(
            count_where(_is("lee", YES)).alias("saben_leer"),
            count_where(_is("escribe", YES)).alias("saben_escribir"),
            count_where(_is("habla", YES)).alias("saben_hablar"),
            _rows().alias("total_postulantes"),
        )
        .orderBy(F.desc("total_postulantes"))
    )


def disability_by_age_band(p: DataFrame) -> DataFrame:
    """Applicants with a disability per route, language and age band."""
    band = classify(
        [
            (F.col("edad").isNull(), "Sin datos"),
            (F.col("edad") < 18, "Menor de 18"),
            (F.col("edad") <= 25, "18-25"),
        ],
        "Mayor de 25",
    )
    return (
        p.where(_is("tiene_discapacidad", YES))
        .groupBy("modalidad", "idioma", band.alias("rango_edad"))
        .agg(_rows().alias("cantidad_con_discapacidad"))
        .orderBy(F.desc("cantidad_con_discapacidad"))
    )


def count_by_programme(p: DataFrame) -> DataFrame:
    """Applications per programme (``count`` descending)."""
    return p.groupBy("escuela").agg(_rows().alias("count")).orderBy(F.desc("count"))


def count_by_region_sex(p: DataFrame) -> DataFrame:
    """Applications per region and sex."""
    return (
        p.groupBy("departamento", "sexo")
        .agg(_rows().alias("count"))
        .orderBy(F.asc("departamento"), F.desc("count"))
    )


def young_applicants_by_route(p: DataFrame, ages: tuple[int, int] = (18, 22)) -> DataFrame:
    """Applicants aged within ``ages`` per admission route."""
    return (
        p.where(F.col("edad").between(*ages))
        .groupBy("modalidad")
        .agg(_rows().alias("count"))
        .orderBy(F.desc("count"))
    )


def mean_age_by_programme(p: DataFrame) -> DataFrame:
    """Unrounded mean age per programme over known ages."""
    return (
        p.where(F.col("edad").isNotNull())
        .groupBy("escuela")
        .agg(F.avg("edad").alias("edad_promedio"))
        .orderBy(F.desc("edad_promedio"))
    )


def mean_paid_fee_by_region(p: DataFrame) -> DataFrame:
    """Unrounded mean paid fee and number of payers per region."""
    return (
        p.where(_paid())
        .groupBy("departamento")
        .agg(F.avg("pago").alias("pago_promedio"), _rows().alias("total_postulantes"))
        .orderBy(F.desc("pago_promedio"))
    )


def overall_age_fee_means(p: DataFrame) -> DataFrame:
    """One row: mean age and fee of payers with a known age, and their count."""
    return p.where(_paid() & F.col("edad").isNotNull()).agg(
        F.avg("edad").alias("edad_promedio_general"),
        F.avg("pago").alias("pago_promedio_general"),
        _rows().alias("total_registros"),
    )


def location_breakdown(p: DataFrame, min_rows: int = 10) -> DataFrame:
    """Profile per region, province and community type (groups of ``min_rows`` or more)."""
    return (
        p.groupBy("departamento", "provincia", "tipo_comunidad")
        .agg(
            _rows().alias("total_postulantes"),
            F.count_distinct("escuela").alias("carreras_disponibles"),
            F.count_distinct("modalidad").alias("modalidades_disponibles"),
            count_where(_is("sexo", MALE)).alias("hombres"),
            count_where(_is("sexo", FEMALE)).alias("mujeres"),
            rnd(F.avg("edad"), 2).alias("edad_promedio"),
            rnd(mean_where(_paid(), "pago"), 2).alias("pago_promedio"),
        )
        .where(F.col("total_postulantes") >= min_rows)
        .orderBy(F.desc("total_postulantes"))
    )


def academic_demographics(p: DataFrame, min_rows: int = 5) -> DataFrame:
    """Counts, payers, disability and fee range per programme, route, sex and age band."""
    band = classify(
        [(F.col("edad") < 18, "MENOR_18"), (F.col("edad") <= 22, "18_22"), (F.col("edad") <= 27, "23_27")],
        "MAYOR_27",
    )
    return (
        p.where(F.col("edad").isNotNull())
        .groupBy("escuela", "modalidad", "sexo", band.alias("rango_edad"))
        .agg(
            _rows().alias("cantidad"),
            count_where(_paid()).alias("con_pago"),
            count_where(_is("tiene_discapacidad", YES)).alias("con_discapacidad"),
            rnd(mean_where(_paid(), "pago"), 2).alias("pago_promedio"),
            F.min(F.when(_paid(), F.col("pago"))).alias("pago_minimo"),
            F.max("pago").alias("pago_maximo"),
        )
        .where(F.col("cantidad") >= min_rows)
        .orderBy("escuela", "modalidad", F.desc("cantidad"))
    )


def regional_language_profiles(p: DataFrame, min_rows: int = 3) -> DataFrame:
    """Applicants per region, language and literacy profile with a competence level."""
    keys = ("departamento", "idioma", "lee", "escribe", "habla")
    level = classify(
        [
            (_all_skills(YES), "COMPETENCIA_COMPLETA"),
            (_is("lee", YES) | _is("escribe", YES) | _is("habla", YES), "COMPETENCIA_PARCIAL"),
        ],
        "SIN_COMPETENCIA",
    )
    agg = p.groupBy(*keys).agg(
        _rows().alias("total_perfil"),
        F.count_distinct("escuela").alias("carreras_representadas"),
        rnd(F.avg("edad"), 2).alias("edad_promedio"),
        count_where(_is("sexo", MALE)).alias("hombres"),
        count_where(_is("sexo", FEMALE)).alias("mujeres"),
    )
    return (
        agg.where(F.col("total_perfil") >= min_rows)
        .select(
            *keys, "total_perfil", "carreras_representadas", "edad_promedio", "hombres", "mujeres",
            rnd(F.col("mujeres") * 100.0 / F.col("total_perfil"), 2).alias("pct_mujeres"),
            level.alias("nivel_competencia"),
        )
        .orderBy("departamento", F.desc("total_perfil"), "nivel_competencia")
    )


def fee_tier(pago: Column) -> Column:
    """Fee tier: none, low (negatives too), medium, high, premium."""
    return classify(
        [
            (pago.isNull() | (pago == 0), "SIN_PAGO"),
            (pago <= 50, "PAGO_BAJO"),
            (pago <= 150, "PAGO_MEDIO"),
            (pago <= 300, "PAGO_ALTO"),
        ],
        "PAGO_PREMIUM",
    )


def fee_tiers_by_year(p: DataFrame) -> DataFrame:
    """Applicants, reach and revenue per application year, fee tier and route."""
    return (
        p.where(F.col("annio_postulacion").isNotNull())
        .groupBy("annio_postulacion", fee_tier(F.col("pago")).alias("categoria_pago"), "modalidad")
        .agg(
            _rows().alias("total_postulantes"),
            F.count_distinct("departamento").alias("departamentos_origen"),
            F.count_distinct("escuela").alias("carreras_solicitadas"),
            rnd(F.avg("edad"), 2).alias("edad_promedio"),
            F.min("edad").alias("edad_minima"),
            F.max("edad").alias("edad_maxima"),
            F.coalesce(F.sum(F.when(_paid(), F.col("pago"))), F.lit(0)).cast("long").alias("ingresos_totales"),
            rnd(mean_where(_paid(), "pago"), 2).alias("pago_promedio_efectivo"),
        )
        .orderBy(F.desc("annio_postulacion"), F.desc("total_postulantes"))
    )


def inclusion_category() -> Column:
    """Priority (disability), vulnerable (rural or native community) or regular."""
    return classify(
        [
            (_is("tiene_discapacidad", YES), "GRUPO_PRIORITARIO"),
            (F.col("tipo_comunidad").isin(*RURAL_TYPES), "GRUPO_VULNERABLE"),
        ],
        "GRUPO_REGULAR",
    )


def inclusion_groups(p: DataFrame, min_rows: int = 2) -> DataFrame:
    """Access, payment and literacy per disability, community type, route and sex."""
    keys = ("tiene_discapacidad", "tipo_comunidad", "modalidad", "sexo")
    agg = p.groupBy(*keys).agg(
        _rows().alias("total_grupo"),
        F.count_distinct("escuela").alias("carreras_accesibles"),
        F.count_distinct("departamento").alias("regiones_origen"),
        rnd(F.avg("edad"), 2).alias("edad_promedio"),
        count_where(_paid()).alias("realizaron_pago"),
        rnd(mean_where(_paid(), "pago"), 2).alias("pago_promedio"),
        count_where(_all_skills(YES)).alias("competencia_completa"),
        count_where(_all_skills(NO)).alias("sin_competencia"),
    )
    category = inclusion_category()
    order = classify([(category == "GRUPO_PRIORITARIO", 1), (category == "GRUPO_VULNERABLE", 2)], 3)
    return (
        agg.where(F.col("total_grupo") >= min_rows)
        .select(
            *keys, "total_grupo", "carreras_accesibles", "regiones_origen", "edad_promedio", "realizaron_pago",
            rnd(F.col("realizaron_pago") * 100.0 / F.col("total_grupo"), 2).alias("pct_con_pago"),
            "pago_promedio", "competencia_completa", "sin_competencia",
            rnd(F.col("competencia_completa") * 100.0 / F.col("total_grupo"), 2).alias("pct_competencia_completa"),
            category.alias("categoria_inclusion"),
        )
        .orderBy(order, F.desc("total_grupo"))
    )


# ---------------------------------------------------------------- reusable views

def programme_summary(p: DataFrame) -> DataFrame:
    """Per programme: rows, mean age, mean fee (zeros and negatives included)."""
    return p.groupBy("escuela").agg(
        _rows().alias("total_postulantes"),
        F.avg("edad").alias("edad_promedio"),
        F.avg("pago").alias("pago_promedio"),
    )


def region_summary(p: DataFrame) -> DataFrame:
    """Per region: rows and number of distinct programmes."""
    return p.groupBy("departamento").agg(
        _rows().alias("total_estudiantes"), F.count_distinct("escuela").alias("carreras_ofertadas")
    )


def high_fee_applicants(p: DataFrame, min_fee: int = 200) -> DataFrame:
    """Applications with a fee above ``min_fee``."""
    return p.where(F.col("pago") > min_fee).select("uuid", "escuela", "departamento", "pago", "edad")


def sex_route_counts(p: DataFrame) -> DataFrame:
    """Applications per sex and admission route."""
    return p.groupBy("sexo", "modalidad").agg(_rows().alias("cantidad"))


def geographic_view(p: DataFrame) -> DataFrame:
    """Applicants, mean age and sexes per region, province and origin district."""
    return p.groupBy("departamento", "provincia", "distrito_origen").agg(
        _rows().alias("total_postulantes"),
        F.avg("edad").alias("edad_promedio"),
        count_where(_is("sexo", MALE)).alias("hombres"),
        count_where(_is("sexo", FEMALE)).alias("mujeres"),
    )


def academic_view(p: DataFrame) -> DataFrame:
    """Paid-fee statistics per programme and admission route."""
    return (
        p.where(_paid())
        .groupBy("escuela", "modalidad")
        .agg(
            _rows().alias("cantidad_postulantes"),
            F.avg("pago").alias("pago_promedio"),
            F.max("pago").alias("pago_maximo"),
            F.min("pago").alias("pago_minimo"),
        )
    )


def skills_view(p: DataFrame) -> DataFrame:
    """Applicants and mean age per language and literacy profile."""
    return p.groupBy("idioma", "lee", "escribe", "habla").agg(
        _rows().alias("total"), F.avg("edad").alias("edad_promedio")
    )


# Session view names under which the reusable views are registered.
VIEW_NAMES = {
    "programme_summary": "resumen_carreras",
    "region_summary": "resumen_departamentos",
    "high_fee_applicants": "postulantes_destacados",
    "sex_route_counts": "distribucion_sexo_modalidad",
    "geographic_view": "vista_geografica",
    "academic_view": "vista_academica",
    "skills_view": "vista_habilidades",
}


# ---------------------------------------------------------------- descriptive statistics

def fee_stats_by_programme(p: DataFrame) -> DataFrame:
    """Max, min, mean, exact median and count of paid fees per programme.

    Every programme of the table is kept; one without a paid row gets 0s.
    """
    paid = F.when(_paid(), F.col("pago"))
    agg = p.groupBy("escuela").agg(
        F.max(paid).cast("double").alias("pago_maximo"),
        F.min(paid).cast("double").alias("pago_minimo"),
        F.avg(paid).alias("pago_promedio"),
        F.median(paid).cast("double").alias("pago_mediana"),
        count_where(_paid()).alias("total_postulantes"),
    )
    zero = F.lit(0.0)
    return agg.select(
        "escuela",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("pago_maximo", "pago_minimo", "pago_promedio", "pago_mediana")],
        "total_postulantes",
    ).orderBy(F.desc("pago_maximo"))


def age_stats_by_region(p: DataFrame) -> DataFrame:
    """Age extremes, mean, exact median and population deviation per region."""
    return (
        p.where(F.col("edad").isNotNull())
        .groupBy("departamento")
        .agg(
            F.max("edad").cast("double").alias("edad_maxima"),
            F.min("edad").cast("double").alias("edad_minima"),
            F.avg("edad").alias("edad_promedio"),
            F.median("edad").cast("double").alias("edad_mediana"),
            F.stddev_pop("edad").alias("desviacion_std"),
            _rows().alias("total_postulantes"),
        )
        .orderBy(F.desc("edad_promedio"))
    )


def age_profile(p: DataFrame) -> DataFrame:
    """One-row profile of known ages with index quartiles."""
    return profile(p.select("edad"), "edad")


def fee_profile(p: DataFrame) -> DataFrame:
    """One-row profile of paid fees with index quartiles."""
    return profile(p.where(_paid()).select("pago"), "pago")


def age_variation_by_route(p: DataFrame) -> DataFrame:
    """Mean, population deviation and coefficient of variation of age per route."""
    agg = (
        p.where(F.col("edad").isNotNull())
        .groupBy("modalidad")
        .agg(_rows().alias("total_postulantes"), F.avg("edad").alias("_m"), F.stddev_pop("edad").alias("_sd"))
    )
    cv = F.when(F.col("_m") > 0, rnd(100.0 * F.col("_sd") / F.col("_m"), 2)).otherwise(F.lit(0.0))
    return agg.select(
        "modalidad",
        "total_postulantes",
        rnd(F.col("_m"), 2).alias("edad_promedio"),
        rnd(F.col("_sd"), 3).alias("desviacion_estandar"),
        cv.alias("coef_variacion_pct"),
    ).orderBy(F.desc("coef_variacion_pct"))


# ---------------------------------------------------------------- ratios and indices

def share_by_sex_region(p: DataFrame) -> DataFrame:
    """Share (r3 percent) of all applications per sex and region."""
    return share_of_total(p, ["sexo", "departamento"]).orderBy(F.desc("porcentaje"))


def fee_gap_by_sex(p: DataFrame) -> DataFrame:
    """Mean paid fee of men and women per programme, ratio and difference."""
    agg = (
        p.where(_paid())
        .groupBy("escuela")
        .agg(
            F.coalesce(mean_where(_is("sexo", MALE), "pago"), F.lit(0.0)).alias("pago_prom_masculino"),
            F.coalesce(mean_where(_is("sexo", FEMALE), "pago"), F.lit(0.0)).alias("pago_prom_femenino"),
        )
    )
    m, f = F.col("pago_prom_masculino"), F.col("pago_prom_femenino")
    return agg.select(
        "escuela",
        "pago_prom_masculino",
        "pago_prom_femenino",
        F.when(f > 0, rnd(m / f, 4)).otherwise(F.lit(0.0)).alias("ratio_m_f"),
        (m - f).alias("diferencia_pagos"),
    ).orderBy(F.desc("ratio_m_f"))


def programme_diversity(p: DataFrame) -> DataFrame:
    """Shannon diversity and evenness of programme choice per region."""
    return shannon_diversity(p, ["departamento"], "escuela").orderBy(F.desc("indice_shannon"))


def programme_competition(p: DataFrame, seats: dict[str, int] | None = None, default_seats: int = DEFAULT_SEATS) -> DataFrame:
    """Applicants per seat for each programme, seats from a fixed lookup."""
    seats = PROGRAMME_SEATS if seats is None else seats
    counts = p.groupBy("escuela").agg(_rows().alias("total_postulantes"))
    cap = lookup(F.col("escuela"), seats, default_seats).cast("int")
    with_cap = counts.select("escuela", "total_postulantes", cap.alias("capacidad_estimada"))
    pct = rnd(F.col("capacidad_estimada") * 100.0 / F.col("total_postulantes"), 2)
    return with_cap.select(
        "escuela",
        "total_postulantes",
        "capacidad_estimada",
        rnd(F.col("total_postulantes") / F.col("capacidad_estimada"), 3).alias("ratio_competencia"),
        pct.alias("pct_ocupacion"),
        pct.alias("indice_selectividad"),
    ).orderBy(F.desc("ratio_competencia"))


def competitiveness_index(
    p: DataFrame, min_rows: int = 50, min_regions: int = 3, fee_factor: float = 0.8
) -> DataFrame:
    """Weighted competitiveness index per programme over paying applicants.

    The overall paid mean comes from the same per-programme partial sums, as
    a scalar subquery, so the table is read once.
    """
    agg = (
        p.where(_paid())
        .groupBy("escuela")
        .agg(
            _rows().alias("total_postulantes"),
            F.count_distinct("departamento").alias("diversidad_geografica"),
            F.count_distinct("modalidad").alias("modalidades_disponibles"),
            F.sum("pago").alias("_sum"),
            F.avg("pago").alias("_mean"),
            F.stddev_samp("pago").alias("_sd"),
            count_where(_is("sexo", FEMALE)).alias("mujeres"),
            count_where(_is("tiene_discapacidad", YES)).alias("con_discapacidad"),
        )
    )
    overall = agg.agg(F.sum("_sum") / F.sum("total_postulantes")).scalar()
    n = F.col("total_postulantes")
    # Decimal weights keep the count terms exact; only the mean term is a double.
    index = (
        F.lit(Decimal("0.4")) * n
        + F.lit(Decimal("0.3")) * F.col("diversidad_geografica")
        + F.lit(Decimal("0.003")) * F.col("_mean")
    )
    return (
        agg.where((n >= min_rows) & (F.col("diversidad_geografica") >= min_regions) & (F.col("_mean") > fee_factor * overall))
        .select(
            "escuela", "total_postulantes", "diversidad_geografica", "modalidades_disponibles",
            rnd(F.col("_mean"), 2).alias("pago_promedio"),
            rnd(F.col("_sd"), 2).alias("desviacion_pago"),
            "mujeres", "con_discapacidad",
            rnd(F.col("mujeres") * 100.0 / n, 2).alias("pct_mujeres"),
            rnd(F.col("con_discapacidad") * 100.0 / n, 2).alias("pct_discapacidad"),
            rnd(index, 2).alias("indice_competitividad"),
        )
        .orderBy(F.desc("indice_competitividad"), F.desc("diversidad_geografica"), F.desc("pct_mujeres"), F.desc("total_postulantes"))
    )


# ---------------------------------------------------------------- joins

def applicants_with_programme_stats(p: DataFrame) -> DataFrame:
    """Each application beside its programme's count, mean age and mean fee."""
    stats = programme_summary(p)
    return (
        p.select("uuid", "escuela", "edad", "pago")
        .join(stats, "escuela", "inner")
        .select("uuid", "escuela", "edad", "pago", "total_postulantes", "edad_promedio", "pago_promedio")
    )


def applicants_with_region_stats(p: DataFrame) -> DataFrame:
    """Each application beside its region's count and number of programmes."""
    return (
        p.select("uuid", "departamento", "escuela")
        .join(region_summary(p), "departamento", "inner")
        .select("uuid", "departamento", "escuela", "total_estudiantes", "carreras_ofertadas")
    )


def high_fee_with_programme_context(p: DataFrame, min_fee: int = 200) -> DataFrame:
    """Applications above ``min_fee`` with their programme's count and mean fee.

    Rows with a NULL programme stay, with NULL statistics.
    """
    stats = programme_summary(p).select("escuela", "total_postulantes", "pago_promedio")
    return (
        high_fee_applicants(p, min_fee)
        .join(stats, "escuela", "left")
        .select("uuid", "escuela", "pago", "edad", "total_postulantes", "pago_promedio")
    )


def programme_sex_comparison(p: DataFrame) -> DataFrame:
    """Programme summary and sex counts matched in full (NULL programme twice)."""
    a = programme_summary(p).select(F.col("escuela").alias("_ea"), "total_postulantes", "edad_promedio")
    b = p.groupBy("escuela").agg(
        count_where(_is("sexo", MALE)).alias("hombres"), count_where(_is("sexo", FEMALE)).alias("mujeres")
    ).withColumnRenamed("escuela", "_eb")
    return (
        a.join(b, F.col("_ea") == F.col("_eb"), "full_outer")
        .select(
            F.coalesce("_ea", "_eb").alias("carrera"), "total_postulantes", "hombres", "mujeres", "edad_promedio"
        )
        .orderBy(F.desc_nulls_last("total_postulantes"))
    )


def route_sex_grid(p: DataFrame) -> DataFrame:
    """Complete route-by-sex grid with counts; NULL cells and absent pairs are 0."""
    from padron.operators.groups import complete_grid

    return complete_grid(p, ["modalidad", "sexo"], sex_route_counts(p), "cantidad", 0).orderBy(
        "modalidad", "sexo"
    )


def _first_of_each(rows: DataFrame, by: list[str], order: list[Column], limit: int | None) -> DataFrame:
    """The first ``limit`` rows of each group; Spark drops the others before it moves any row."""
    if limit is None:
        return rows
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")


def age_vs_local_area(p: DataFrame, limit: int | None = 15) -> DataFrame:
    """Applications from the most populous areas against their area's age and sex mix."""
    keys = ["departamento", "provincia", "distrito_origen"]
    areas = geographic_view(p.where(F.col("departamento").isNotNull() & F.col("provincia").isNotNull() & F.col("distrito_origen").isNotNull()))
    rows = p.where(F.col("edad").isNotNull()).select("uuid", "escuela", "edad", *keys)
    # Inside an area the order of the report is that of the ages.
    rows = _first_of_each(rows, keys, [F.desc("edad"), F.asc("uuid"), F.asc("escuela")], limit)
    out = rows.join(areas, keys, "inner").select(
        "uuid", "escuela", "departamento", "edad",
        F.col("total_postulantes").alias("postulantes_region"),
        F.col("edad_promedio").alias("edad_prom_region"),
        rnd(F.col("edad") - F.col("edad_promedio"), 2).alias("diferencia_edad_region"),
        "hombres", "mujeres",
        rnd(F.try_divide(F.col("hombres") * 100.0, (F.col("hombres") + F.col("mujeres")).cast("double")), 2).alias(
            "pct_masculino_region"
        ),
    )
    out = out.orderBy(F.desc("postulantes_region"), F.desc("diferencia_edad_region"), "uuid", "escuela")
    return out.limit(limit) if limit is not None else out


def programme_route_fee_comparison(p: DataFrame) -> DataFrame:
    """Applicants with a recorded fee per programme and route against its paid-fee statistics.

    Both sides are aggregated before the join, so only one row per pair moves.
    """
    direct = p.where(F.col("pago").isNotNull()).groupBy("escuela", "modalidad").agg(
        _rows().alias("postulantes_directos")
    )
    view = academic_view(p).select(
        F.col("escuela").alias("_e"), F.col("modalidad").alias("_m"),
        F.col("cantidad_postulantes").alias("total_modalidad_carrera"),
        "pago_promedio", "pago_maximo", "pago_minimo",
    )
    joined = direct.join(view, (F.col("escuela") == F.col("_e")) & (F.col("modalidad") == F.col("_m")), "left")
    level = classify([(F.col("pago_promedio") > 200, "ALTO"), (F.col("pago_promedio") > 100, "MEDIO")], "BAJO")
    return joined.select(
        "escuela", "modalidad", "postulantes_directos", "total_modalidad_carrera",
        "pago_promedio", "pago_maximo", "pago_minimo",
        rnd(F.col("postulantes_directos") * 100.0 / F.col("total_modalidad_carrera"), 2).alias("pct_participacion"),
        level.alias("nivel_pago"),
    ).orderBy(F.desc_nulls_last("pago_promedio"), F.desc("postulantes_directos"))


def language_profile_by_programme(p: DataFrame, min_rows: int = 5) -> DataFrame:
    """Applicants per programme and language profile against the profile overall."""
    profile_keys = ["idioma", "lee", "escribe", "habla"]
    known = p.where(F.col("edad").isNotNull())
    for k in profile_keys:
        known = known.where(F.col(k).isNotNull())
    groups = (
        known.groupBy("escuela", *profile_keys)
        .agg(_rows().alias("estudiantes_perfil"), rnd(F.avg("edad"), 2).alias("edad_prom_carrera_perfil"))
        .where(F.col("estudiantes_perfil") >= min_rows)
    )
    view = skills_view(p).select(
        *profile_keys, F.col("total").alias("total_perfil_linguistico"), F.col("edad_promedio").alias("edad_prom_perfil")
    )
    return (
        groups.join(view, profile_keys, "inner")
        .select(
            "escuela", *profile_keys, "estudiantes_perfil", "total_perfil_linguistico", "edad_prom_perfil",
            "edad_prom_carrera_perfil",
            rnd(F.col("estudiantes_perfil") * 100.0 / F.col("total_perfil_linguistico"), 2).alias("pct_carrera_en_perfil"),
            F.concat_ws("-", "lee", "escribe", "habla").alias("codigo_habilidades"),
        )
        .orderBy(F.desc("total_perfil_linguistico"), F.desc("estudiantes_perfil"))
    )


def fee_vs_region_and_programme(p: DataFrame, limit: int | None = 20) -> DataFrame:
    """Applications furthest above their region's mean fee, against region and programme means."""
    rows = p.where(F.col("pago").isNotNull() & F.col("edad").isNotNull())
    region = rows.groupBy("departamento").agg(_rows().alias("total_dept"), F.avg("pago").alias("pago_prom_dept"))
    programme = (
        p.where(F.col("pago").isNotNull())
        .groupBy("escuela")
        .agg(_rows().alias("total_carrera"), F.avg("pago").alias("pago_prom_carrera"))
    )
    # Inside a region and programme the order of the report is that of the fees, or of the ids if neither is known.
    fee = F.when(F.col("departamento").isNotNull() | F.col("escuela").isNotNull(), F.col("pago"))
    first = _first_of_each(
        rows.select("uuid", "departamento", "escuela", "pago", "edad"),
        ["departamento", "escuela"], [fee.desc(), F.asc("uuid")], limit,
    )
    joined = (
        first.join(region, "departamento", "left")
        .join(programme, "escuela", "left")
    )
    above_dept = F.col("pago") > F.col("pago_prom_dept")
    above_prog = F.col("pago") > F.col("pago_prom_carrera")
    category = classify(
        [(above_dept & above_prog, "SUPERIOR_AMBOS"), (above_dept, "SUPERIOR_DEPT"), (above_prog, "SUPERIOR_CARRERA")],
        "INFERIOR_AMBOS",
    )
    out = joined.select(
        "uuid", "departamento", "escuela", "pago", "edad", "total_dept", "pago_prom_dept", "total_carrera",
        "pago_prom_carrera",
        rnd(F.col("pago") - F.col("pago_prom_dept"), 2).alias("diferencia_pago_dept"),
        rnd(F.col("pago") - F.col("pago_prom_carrera"), 2).alias("diferencia_pago_carrera"),
        category.alias("categoria_pago"),
    ).orderBy(
        F.desc_nulls_last("diferencia_pago_dept"), F.desc_nulls_last("diferencia_pago_carrera"), "uuid", "escuela"
    )
    return out.limit(limit) if limit is not None else out


def _fee_counts(rows: DataFrame, *groups: str) -> DataFrame:
    """``_rows`` per group, fee and age, written once: the ranks and means of a report all come from it."""
    return written(rows.groupBy(*groups, "pago", "edad").agg(_rows().alias("_rows")), "fee-counts")


def top_payers_by_region_and_programme(p: DataFrame, top: int = 5) -> DataFrame:
    """Top payers per region or programme with quartile, age percentile and region mean.

    The first ``top`` rows of each region and programme together hold every
    row that can be reported.  Only the reported rows are then ranked, by
    counting the rows ahead of them: those with other fees from one table of
    counts, those with the same fee by comparing the tiebreak.
    """
    with_fee = p.where(F.col("pago").isNotNull())
    counts = _fee_counts(with_fee, "departamento", "escuela")
    known = counts.where(F.col("edad").isNotNull())
    base = with_fee.where(F.col("edad").isNotNull()).select("uuid", "departamento", "escuela", "pago", "edad")
    tie = ["uuid", "escuela", "edad", "departamento"]
    order = [F.desc("pago"), *[F.asc_nulls_first(c) for c in tie]]
    # Copies of one row are numbered once, so that all rankings put them in the same order.
    copy = F.row_number().over(Window.partitionBy(*base.columns).orderBy(F.lit(0))) - 1
    first = _first_of_each(base, ["departamento", "escuela"], order, top).withColumn("_copy", copy)
    first = written(first.withColumn("_id", F.monotonically_increasing_id()), "top-payers")
    order.append(F.asc("_copy"))
    places = {f"_in_{g}": F.row_number().over(Window.partitionBy(g).orderBy(*order)) for g in ("departamento", "escuela")}
    rows = first.withColumns(places).where((F.col("_in_departamento") <= top) | (F.col("_in_escuela") <= top))
    rows = written(rows.drop(*places), "top-payers")
    rows = with_tied_rows_before(
        rows, base, "pago", tie, "_id", {"_tied_dept": "departamento", "_tied_carrera": "escuela", "_tied": None}
    )
    for value, by, descending, names in (
        ("pago", ["departamento"], True, {"rank": "_rank_dept"}),
        ("pago", ["escuela"], True, {"rank": "_rank_carrera"}),
        ("pago", [], False, {"rank": "_rank", "group_rows": "_total"}),
        ("edad", [], False, {"percent_rank": "_pr_edad"}),
    ):
        rows = with_value_ranks(rows, value, by, descending, names, stats_from=known, weight="_rows")
    kept = rows.withColumns({
        "rank_pago_dept": (F.col("_rank_dept") + F.col("_tied_dept") + F.col("_copy")).cast("int"),
        "rank_pago_carrera": (F.col("_rank_carrera") + F.col("_tied_carrera") + F.col("_copy")).cast("int"),
        "cuartil_pago_general": ntile_of(F.col("_rank") - 1 + F.col("_tied") + F.col("_copy"), F.col("_total"), 4),
    })
    stats = counts.groupBy("departamento").agg(
        (F.sum(F.col("pago") * F.col("_rows")) / F.sum("_rows")).alias("pago_prom_dept"),
        F.sum("_rows").alias("total_estudiantes"),
    )
    category = classify(
        [
            (F.col("rank_pago_dept") <= 3, "TOP_3_DEPARTAMENTO"),
            (F.col("rank_pago_carrera") <= 3, "TOP_3_CARRERA"),
            (F.col("cuartil_pago_general") == 4, "CUARTIL_SUPERIOR"),
        ],
        "REGULAR",
    )
    return (
        kept.join(stats, "departamento", "inner")
        .select(
            "uuid", "departamento", "escuela", "pago", "edad", "rank_pago_dept", "rank_pago_carrera",
            "cuartil_pago_general", rnd(F.col("_pr_edad"), 4).alias("percentil_edad"), "pago_prom_dept",
            "total_estudiantes", category.alias("categoria_ranking"),
        )
        .orderBy("departamento", "rank_pago_dept")
    )


# ---------------------------------------------------------------- window analyses

def fee_window_metrics(p: DataFrame) -> DataFrame:
    """Per paid application: region rank, neighbours and running mean age; programme rank and totals; global ranks.

    Only the row number and its neighbours differ between rows of one region,
    programme and fee.  All other columns are worked out once per such group,
    from one table of counts, and joined to the rows.
    """
    rows = p.where(_paid()).select("uuid", "departamento", "escuela", "pago", "edad")
    counts = _fee_counts(rows, "departamento", "escuela")
    groups = ["departamento", "escuela", "pago"]
    metrics = counts.select(*groups).distinct()
    for by, names, mean_of in (
        (["departamento"], {"running_mean": "edad_prom_dept"}, "edad"),
        (["escuela"], {"rank": "rank_pago_carrera"}, None),
        ([], {"dense_rank": "dense_rank_general", "percent_rank": "percentil_pago"}, None),
    ):
        metrics = with_value_ranks(metrics, "pago", by, True, names, mean_of, stats_from=counts, weight="_rows")
    totals = counts.groupBy("escuela").agg(
        F.sum(F.col("pago") * F.col("_rows")).alias("total_pago_carrera"),
        F.max("pago").alias("pago_max_carrera"),
        F.min("pago").alias("pago_min_carrera"),
    )
    metrics = written(join_null_safe(metrics, totals, ["escuela"]), "fee-metrics")
    numbered = with_row_numbers(
        rows, "pago", ["uuid", "escuela", "edad"], by=["departamento"], descending=True,
        names={"row_number": "ranking_pago_dept", "lag": "pago_anterior", "lead": "pago_siguiente"},
    )
    return join_null_safe(numbered, metrics, groups).select(
        "uuid", "departamento", "escuela", "pago", "edad", "ranking_pago_dept", "rank_pago_carrera",
        "dense_rank_general", "total_pago_carrera", "edad_prom_dept", "pago_max_carrera", "pago_min_carrera",
        "pago_anterior", "pago_siguiente", "percentil_pago",
    )


def fee_percentiles(p: DataFrame, limit: int = 30) -> DataFrame:
    """Highest-percentile paid applications with programme ranks, deciles and mean gaps.

    The percentile grows with the fee, so the report holds the ``limit``
    highest fees, and the first rows of each programme (one more than
    ``limit``, for the next fee) hold all of them.  Percentiles, deciles, age
    ranks and means come from one table of counts over all rows.
    """
    base = p.where(_paid() & F.col("edad").isNotNull()).select("uuid", "escuela", "pago", "edad")
    counts = _fee_counts(base, "escuela")
    tie = ["uuid", "edad", "escuela"]
    order = [F.desc("pago"), *[F.asc_nulls_first(c) for c in tie]]
    programme = Window.partitionBy("escuela").orderBy(*order)
    rows = _first_of_each(base, ["escuela"], order, limit + 1).withColumns({
        "rank_pago_carrera": F.row_number().over(programme),
        "pago_anterior": F.lag("pago").over(programme),
        "pago_siguiente": F.lead("pago").over(programme),
    })
    # Copies of one row follow each other in the programme's order and in that of all rows.
    copy = F.row_number().over(Window.partitionBy(*base.columns).orderBy("rank_pago_carrera")) - 1
    rows = rows.withColumn("_copy", copy)
    rows = rows.orderBy(F.desc("pago"), F.asc_nulls_first("escuela"), "rank_pago_carrera").limit(limit)
    rows = written(rows.withColumn("_id", F.monotonically_increasing_id()), "top-fees")
    rows = with_tied_rows_before(rows, base, "pago", tie, "_id", {"_tied": None})
    for value, by, names in (
        ("edad", ["escuela"], {"dense_rank": "rank_edad_carrera"}),
        ("pago", [], {"percent_rank": "percentil_pago_general", "rank": "_rank", "group_rows": "_total"}),
    ):
        rows = with_value_ranks(rows, value, by, names=names, stats_from=counts, weight="_rows")
    means = counts.groupBy("escuela").agg((F.sum(F.col("pago") * F.col("_rows")) / F.sum("_rows")).alias("pago_prom_carrera"))
    return join_null_safe(rows, means, ["escuela"]).select(
        "uuid", "escuela", "pago", "edad", "rank_pago_carrera", "rank_edad_carrera", "percentil_pago_general",
        ntile_of(F.col("_rank") - 1 + F.col("_tied") + F.col("_copy"), F.col("_total"), 10).alias("decil_pago"),
        "pago_prom_carrera", (F.col("pago") - F.col("pago_prom_carrera")).alias("diferencia_promedio"),
        "pago_anterior", "pago_siguiente",
    ).orderBy(F.desc("percentil_pago_general"), F.asc_nulls_first("escuela"), "rank_pago_carrera")


# ---------------------------------------------------------------- sorts and scorecards

def applications_by_fee_then_age(p: DataFrame) -> DataFrame:
    """All applications by fee descending (NULL last), then age ascending (NULL first)."""
    columns = ["uuid", "escuela", "edad", "pago", "departamento"]
    return sorted_with_ties_in_input_order(p.select(*columns), F.desc_nulls_last("pago"), F.asc_nulls_first("edad"))


def applications_by_region_programme(p: DataFrame) -> DataFrame:
    """All applications by region, then programme (NULL first)."""
    columns = ["departamento", "escuela", "sexo", "modalidad"]
    return sorted_with_ties_in_input_order(p.select(*columns), F.asc_nulls_first("departamento"), F.asc_nulls_first("escuela"))


def inclusion_score(p: DataFrame, regions: tuple[str, ...] = (*MAIN_REGIONS, "PIURA"), limit: int | None = 25) -> DataFrame:
    """Inclusion score of paid applicants in ``regions`` with a category.

    The score 0.4*pago + 0.3*edad + 10 (women) + 15 (disability) is computed in
    exact decimal arithmetic and returned as a double.
    """
    rows = p.where(_paid() & F.col("edad").isNotNull() & F.col("departamento").isin(*regions))
    dec = "decimal(20,1)"
    score = (
        F.col("pago").cast(dec) * F.lit(Decimal("0.4"))
        + F.col("edad").cast(dec) * F.lit(Decimal("0.3"))
        + F.when(_is("sexo", FEMALE), F.lit(Decimal("10"))).otherwise(F.lit(Decimal("0")))
        + F.when(_is("tiene_discapacidad", YES), F.lit(Decimal("15"))).otherwise(F.lit(Decimal("0")))
    )
    category = classify(
        [
            ((F.col("pago") > 200) & (F.col("edad") < 25), "PREMIUM_JOVEN"),
            (F.col("pago") > 150, "ALTO_VALOR"),
            (_is("tiene_discapacidad", YES) | _is("tipo_comunidad", "RURAL"), "PRIORITARIO"),
        ],
        "REGULAR",
    )
    out = rows.select(
        "uuid", "escuela", "departamento", "modalidad", "edad", "pago",
        score.cast("double").alias("puntaje_inclusion"), category.alias("categoria"),
    ).orderBy("categoria", F.desc("puntaje_inclusion"), F.desc("pago"), "edad", "uuid")
    return out.limit(limit) if limit is not None else out


def priority_scores(p: DataFrame) -> DataFrame:
    """The four rule scores and the tier of every applicant with a known age."""
    oportunidad = F.col("modalidad").contains("OPORTUNIDAD")
    rural = F.col("tipo_comunidad").isin(*RURAL_TYPES)
    disabled = _is("tiene_discapacidad", YES)
    prioridad = classify(
        [
            (disabled, 100),
            (rural, 80),
            (_is("sexo", FEMALE) & oportunidad, 60),
            (~F.col("departamento").isin(*MAIN_REGIONS), 40),
        ],
        20,
    )
    pago = F.col("pago")
    economico = classify(
        [(pago.isNull() | (pago == 0), 100), (pago <= 50, 80), (pago <= 100, 60), (pago <= 200, 40)], 20
    )
    academico = classify(
        [
            (_is("modalidad", "EXONERADO"), 100),
            (oportunidad & (F.col("edad") <= 20), 80),
            (oportunidad, 60),
            (_is("modalidad", "EXTRAORDINARIO"), 40),
        ],
        20,
    )
    skills = sum(F.when(_is(c, YES), 1).otherwise(0) for c in ("lee", "escribe", "habla"))
    linguistico = classify([(skills == 3, 100), (skills == 2, 70), (skills == 1, 40)], 10)
    tier = classify([(disabled & _is("tipo_comunidad", "RURAL"), 1), (disabled, 2), (rural, 3)], 4)
    return p.where(F.col("edad").isNotNull()).select(
        "uuid", "departamento", "escuela", "modalidad", "sexo", "edad", "pago", "tiene_discapacidad", "tipo_comunidad",
        prioridad.cast("int").alias("puntaje_prioridad"),
        economico.cast("int").alias("puntaje_economico"),
        academico.cast("int").alias("puntaje_academico"),
        linguistico.cast("int").alias("puntaje_linguistico"),
        tier.cast("int").alias("_tier"),
    )


def priority_scorecard(p: DataFrame, limit: int | None = 30) -> DataFrame:
    """Highest-priority applicants by tier, then total score."""
    scored = priority_scores(p)
    total = F.col("puntaje_prioridad") + F.col("puntaje_economico") + F.col("puntaje_academico") + F.col("puntaje_linguistico")
    out = scored.orderBy(
        "_tier", total.desc(), F.asc_nulls_first("pago"), F.asc_nulls_first("edad"),
        F.asc_nulls_first("departamento"), "uuid",
    ).drop("_tier")
    return out.limit(limit) if limit is not None else out


def applicant_segments(p: DataFrame, limit: int | None = 40, small_region_rows: int = 100) -> DataFrame:
    """Four overlapping applicant segments stacked with their criterion.

    One scan counts the regions' rows and one finds the segments of every row.
    """
    regions = p.groupBy("departamento").agg((_rows() < small_region_rows).alias("_small"))
    rows = p.join(regions, "departamento", "left")
    cols = ["uuid", "escuela", "departamento", "pago", "edad"]
    segments = [
        dict(name="ALTO_RENDIMIENTO", rank=1, where=F.col("pago") > 250, order_value=F.col("pago"),
             criterion="Pago superior a 250 soles"),
        dict(name="INCLUSION_SOCIAL", rank=2, where=_is("tiene_discapacidad", YES) | _is("tipo_comunidad", "RURAL"),
             order_value=F.when(_is("tiene_discapacidad", YES), 1).otherwise(2),
             criterion="Discapacidad o comunidad rural"),
        dict(name="JOVENES_TALENTO", rank=3,
             where=F.col("edad").between(16, 19) & F.col("modalidad").contains("OPORTUNIDAD") & (F.col("pago") > 100),
             order_value=F.col("edad"), criterion="Jóvenes de 16-19 años con modalidad oportunidad"),
        dict(name="DIVERSIDAD_GEOGRAFICA", rank=4, where=F.col("_small") & _paid(), order_value=F.col("pago"),
             criterion="Departamentos con menor representación"),
    ]
    stacked = stack_segments(rows, segments, cols)
    out = stacked.orderBy("prioridad_orden", "orden_valor", "uuid")
    return out.limit(limit) if limit is not None else out
