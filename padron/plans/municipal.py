"""Analyses of municipal service charges.

Every function reads the typed charges table produced by
``padron.sources.tables.conform_charges``: ``periodo`` is the integer year
(NULL when the stored text is not a number) and ``periodo_texto`` the period
exactly as stored.  Reports described as "uncast" group or filter on the
stored text.  One taxpayer may hold a large share of all rows; grouped
aggregates are combined partially on every partition before the shuffle, so
such a key costs one row per partition, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.columns import (
    exact, exact_sum, millionths, rnd, rounded_cents, rounded_deviation, rounded_mean, rounded_quotient, whole_sum,
)
from padron.operators.groups import compare_periods, split_hot_key_join
from padron.operators.ranking import ntile_of, sorted_with_ties_in_input_order

PARQUE = "monto_parque_jardin"
SERENAZGO = "monto_serenazgo"
RESIDUOS = "monto_residuos_solidos"
BARRIDO = "monto_barrido_calles"
PCT = "porcentaje_condominio"
DESC_SER = "descuento_tope_serenazgo"
DESC_PAR = "descuento_tope__parque_jardin"


def _rows() -> Column:
    return F.count(F.lit(1))


def _stored_period() -> Column:
    return F.col("periodo_texto").alias("periodo")


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _row_total() -> Column:
    """Parks + patrol + waste + sweeping; NULL when any of them is NULL."""
    return exact(PARQUE) + exact(SERENAZGO) + exact(RESIDUOS) + exact(BARRIDO)


def _total(col: Column | str) -> Column:
    """The exact sum, rounded to two decimals, as a double."""
    return rnd(exact_sum(col), 2).cast("double")


def _net_sum(gross: str, discount: str) -> Column:
    """The exact sum of the charges less their discounts, over the rows that have both."""
    both = F.col(gross).isNotNull() & F.col(discount).isNotNull()
    return exact_sum(F.when(both, F.col(gross))) - exact_sum(F.when(both, F.col(discount)))


def _mean(col: str) -> Column:
    """The unrounded mean from the exact sum, so that it is the same however rows are dealt."""
    return F.try_divide(exact_sum(col).cast("double"), F.count(col).cast("double"))


# ---------------------------------------------------------------- projections and filters

def charge_columns(c: DataFrame) -> DataFrame:
    """Taxpayer, district, stored period, patrol and parks charges of every row."""
    return c.select("cod_contribuyente", "distrito", _stored_period(), SERENAZGO, PARQUE)


def district_high_patrol_charges(c: DataFrame, district: str = "JESUS MARIA", min_charge: float = 100) -> DataFrame:
    """Rows of one district (exact text) with a patrol charge above ``min_charge``."""
    return c.where((F.col("distrito") == district) & (F.col(SERENAZGO) > min_charge)).select(
        "cod_contribuyente", "distrito", SERENAZGO, _stored_period()
    )


def recent_park_charges(c: DataFrame, from_year: int = 2020, min_charge: float = 50) -> DataFrame:
    """Parks charges above ``min_charge`` from ``from_year`` on, with a known district."""
    return c.where(
        (F.col("periodo") >= from_year) & (F.col(PARQUE) > min_charge) & F.col("distrito").isNotNull()
    ).select("distrito", _stored_period(), PARQUE)


# ---------------------------------------------------------------- grouped aggregations

def patrol_net_by_district_period(c: DataFrame) -> DataFrame:
    """Gross patrol charges, discounts and net per district and integer year."""
    return (
        c.where(_not_null(SERENAZGO, "distrito"))
        .groupBy("distrito", "periodo")
        .agg(
            _rows().alias("total_predios"),
            _total(SERENAZGO).alias("total_serenazgo_bruto"),
            _total(DESC_SER).alias("total_descuentos"),
            rnd(_net_sum(SERENAZGO, DESC_SER), 2).cast("double").alias("total_serenazgo_neto"),
            rounded_mean(PCT, 2).alias("promedio_participacion"),
        )
        .orderBy("distrito", "periodo")
    )


def count_by_district(c: DataFrame) -> DataFrame:
    """Rows per stored district text."""
    return c.groupBy("distrito").agg(_rows().alias("count")).orderBy(F.desc("count"))


def count_by_period(c: DataFrame) -> DataFrame:
    """Rows per stored period text."""
    return c.groupBy(_stored_period()).agg(_rows().alias("count")).orderBy("periodo")


def busy_district_periods(c: DataFrame, min_rows: int = 100) -> DataFrame:
    """(district, stored period) pairs with more than ``min_rows`` rows."""
    return (
        c.groupBy("distrito", _stored_period())
        .agg(_rows().alias("count"))
        .where(F.col("count") > min_rows)
        .orderBy(F.desc("count"))
    )


def mean_charges_by_district(c: DataFrame, min_rows: int = 50) -> DataFrame:
    """Mean patrol, parks and share per district with more than ``min_rows`` rows."""
    return (
        c.groupBy("distrito")
        .agg(
            _mean(SERENAZGO).alias("promedio_serenazgo"),
            _mean(PARQUE).alias("promedio_parque"),
            _mean(PCT).alias("promedio_participacion"),
            _rows().alias("total_registros"),
        )
        .where(F.col("total_registros") > min_rows)
        .orderBy(F.desc("promedio_serenazgo"))
    )


def mean_charges_by_period(c: DataFrame) -> DataFrame:
    """r2 mean waste and sweeping charges per stored period text."""
    return (
        c.groupBy(_stored_period())
        .agg(rounded_mean(RESIDUOS, 2).alias("promedio_residuos"), rounded_mean(BARRIDO, 2).alias("promedio_barrido"), _rows().alias("registros"))
        .orderBy("periodo")
    )


# ---------------------------------------------------------------- descriptive statistics

def charge_extremes_by_district(c: DataFrame) -> DataFrame:
    """Extremes of patrol, parks, waste and share per district (all r2)."""
    measures = {"serenazgo": SERENAZGO, "parque": PARQUE, "residuos": RESIDUOS, "porcentaje": PCT}
    aggs = [_rows().alias("total_registros")]
    for short, col in measures.items():
        aggs += [rnd(F.max(col), 2).alias(f"max_{short}"), rnd(F.min(col), 2).alias(f"min_{short}")]
    aggs.append(rounded_mean(SERENAZGO, 2).alias("promedio_serenazgo"))
    return (
        c.where(_not_null("distrito", SERENAZGO, PARQUE))
        .groupBy("distrito")
        .agg(*aggs)
        .orderBy(F.desc("promedio_serenazgo"))
    )


def _waste_aggs(accuracy: int) -> list[Column]:
    return [
        _rows().alias("n"),
        rounded_mean(RESIDUOS, 2).alias("promedio"),
        rounded_deviation(RESIDUOS, 2).alias("desviacion"),
        rnd(F.max(RESIDUOS), 2).alias("maximo"),
        rnd(F.min(RESIDUOS), 2).alias("minimo"),
        F.percentile_approx(RESIDUOS, 0.5, accuracy).alias("mediana"),
    ]


def waste_charge_stats(c: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Count, r2 mean, sample deviation and extremes, approximate median of waste charges.

    ``percentile_approx`` returns a value present in the input whose rank is
    within n / accuracy of the middle; the sketch is merged partially, so no
    task holds all values.
    """
    agg = c.where(F.col(RESIDUOS).isNotNull()).agg(*_waste_aggs(accuracy))
    return agg.select(
        F.col("n").alias("total_registros"), "promedio", F.col("desviacion").alias("desviacion_estandar"),
        "maximo", "minimo", F.col("mediana").alias("mediana_aproximada"),
    )


def waste_charge_stats_by_district(c: DataFrame, min_rows: int = 100, accuracy: int = 100_000) -> DataFrame:
    """Waste-charge statistics per district with more than ``min_rows`` values."""
    agg = c.where(_not_null("distrito", RESIDUOS)).groupBy("distrito").agg(*_waste_aggs(accuracy))
    return (
        agg.where(F.col("n") > min_rows)
        .select("distrito", F.col("n").alias("registros"), "promedio", "desviacion", "maximo", "minimo", "mediana")
        .orderBy(F.desc("promedio"))
    )


# ---------------------------------------------------------------- ratios and indices

def collection_efficiency(c: DataFrame, limit: int | None = 15) -> DataFrame:
    """Taxpayer-district groups with the largest net parks and patrol charges."""
    net = (exact(PARQUE) + exact(SERENAZGO)) - (exact(DESC_PAR) + exact(DESC_SER))
    agg = (
        c.where(_not_null(PARQUE, SERENAZGO))
        .groupBy("cod_contribuyente", "distrito")
        .agg(
            _rows().alias("num_predios"),
            _total(PARQUE).alias("total_parque"),
            _total(SERENAZGO).alias("total_serenazgo"),
            _total(DESC_PAR).alias("total_desc_parque"),
            _total(DESC_SER).alias("total_desc_serenazgo"),
            _total(net).alias("total_neto"),
        )
        .where(F.col("num_predios") > 1)
    )
    billed = exact("total_parque") + exact("total_serenazgo")
    eff = rounded_quotient(exact("total_neto") * 100, billed, 2).cast("double")
    out = agg.withColumn("eficiencia_cobro", eff).orderBy(
        F.desc_nulls_last("total_neto"), "cod_contribuyente", "distrito"
    )
    return out.limit(limit) if limit is not None else out


def _percent_hundredths(gross: str, discount: str) -> Column:
    """The share of a charge left after its discount, in hundredths of a percent, rounded half away from zero.

    0 for a charge of 0.  Amounts below 10^8 are divided as 64-bit integers.
    """
    size = F.abs(millionths(gross))
    net = millionths(gross) - millionths(discount)
    units = F.call_function("div", F.abs(net) * 20_000 + size, F.nullif(size, F.lit(0)) * 2)
    wide = rounded_quotient((exact(gross) - exact(discount)) * 100, exact(gross), 2) * 100
    signed = F.when((net < 0) != (F.col(gross) < 0), -units).otherwise(units)
    # Decimals are only worked out for rows with a larger amount.
    return F.when(size == 0, F.lit(0).cast("long")).when(net.isNotNull(), signed).when(
        F.col(gross).isNotNull() & F.col(discount).isNotNull(), wide.cast("long"))


def efficiency_by_period(c: DataFrame, min_rows: int = 10) -> DataFrame:
    """Patrol collection efficiency, spread and score per integer year and district."""
    agg = (
        c.where(F.col("periodo").isNotNull() & F.col(SERENAZGO).isNotNull())
        .select("periodo", "distrito", SERENAZGO, DESC_SER, _percent_hundredths(SERENAZGO, DESC_SER).alias("_e"))
        .groupBy("periodo", "distrito")
        .agg(
            _rows().alias("registros"),
            rounded_quotient(whole_sum(F.col("_e")), F.count("_e") * 100, 2).cast("double").alias("eficiencia_promedio"),
            rounded_deviation(F.col("_e") / 100.0, 2).alias("variabilidad_eficiencia"),
            exact_sum(SERENAZGO).alias("total_bruto"),
            _net_sum(SERENAZGO, DESC_SER).alias("total_neto"),
        )
        .where(F.col("registros") > min_rows)
    )
    ratio = F.when(F.col("total_bruto") == 0, F.lit(0.0)).otherwise(
        rounded_quotient(F.col("total_neto"), F.col("total_bruto"), 4).cast("double")
    )
    sd = F.col("variabilidad_eficiencia")
    score = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(
        rnd(F.col("eficiencia_promedio") * F.col("ratio_neto_bruto") / sd, 4)
    )
    return (
        agg.withColumn("ratio_neto_bruto", ratio)
        .withColumn("score_eficiencia", score)
        .withColumns({c: F.col(c).cast("double") for c in ("total_bruto", "total_neto")})
        .orderBy(F.desc_nulls_last("score_eficiencia"))
    )


# ---------------------------------------------------------------- joins

def taxpayer_patrol_vs_district_mean(c: DataFrame, min_rows: int = 1) -> DataFrame:
    """Each multi-row taxpayer's patrol total against its district's per-row mean."""
    groups = (
        c.groupBy("cod_contribuyente", "distrito")
        .agg(exact_sum(SERENAZGO).alias("_total"), _rows().alias("num_predios"))
        .where(F.col("num_predios") > min_rows)
    )
    district = (
        c.where(F.col("distrito").isNotNull())
        .groupBy("distrito")
        .agg(
            exact_sum(SERENAZGO).alias("_sum"), F.count(SERENAZGO).alias("_n"),
            _mean(SERENAZGO).alias("promedio_distrito_serenazgo"),
        )
    )
    gap = rounded_quotient(F.col("_total") * F.col("_n") - F.col("_sum"), F.col("_n"), 2)
    return groups.join(district, "distrito", "inner").select(
        "distrito", "cod_contribuyente", F.col("_total").cast("double").alias("total_serenazgo"), "num_predios",
        "promedio_distrito_serenazgo", gap.cast("double").alias("diferencia_promedio"),
    )


def multi_period_taxpayers(c: DataFrame, entries_per_bucket: int = 2_000_000, ordered: bool = False) -> DataFrame:
    """Taxpayers billed in more than one period, with their sorted period list.

    The list holds every non-NULL stored period of the taxpayer's rows,
    repeats kept, and is repeated on each of the taxpayer's distinct
    (district, parks charge) rows.  It travels as one count per distinct
    period and is expanded where it meets the taxpayer's triples, once for
    each bucket of them.

    The output of a taxpayer is its list length times its triples, which
    for one large taxpayer can be most of all output bytes, so the join is
    split by that weight (``entries_per_bucket`` list entries per bucket)
    and no task writes a whole taxpayer.  ``ordered`` sorts the rows by the
    number of periods (descending) and then by their key, for display; a
    range sort keeps one taxpayer's rows together and balances rows, not
    bytes, so it is off for bulk output.
    """
    per_period = (
        c.where(F.col("periodo_texto").isNotNull())
        .groupBy("cod_contribuyente", "periodo_texto")
        .agg(_rows().alias("_k"))
    )
    periods = F.flatten(F.transform("_pk", lambda x: F.array_repeat(x["periodo_texto"], x["_k"].cast("int"))))
    lists = (
        per_period.groupBy("cod_contribuyente")
        .agg(
            _rows().alias("num_periodos"),
            F.sum("_k").alias("_len"),
            F.sort_array(F.collect_list(F.struct("periodo_texto", "_k"))).alias("_pk"),
        )
        .where(F.col("num_periodos") > 1)
    )
    triples = c.select(F.col("cod_contribuyente").alias("_cod"), "distrito", PARQUE).distinct()
    out = split_hot_key_join(
        lists, triples, ["cod_contribuyente"], ["_cod"], pairs_per_bucket=entries_per_bucket, left_weight=F.col("_len"),
        left_values={"periodos": periods},
    ).select("cod_contribuyente", "num_periodos", "periodos", "distrito", PARQUE)
    if not ordered:
        return out
    return out.orderBy(
        F.desc("num_periodos"),
        F.asc_nulls_first("cod_contribuyente"),
        F.asc_nulls_first("distrito"),
        F.asc_nulls_first(PARQUE),
    )


def patrol_change(
    c: DataFrame, before: str = "2024", after: str = "2025", pairs_per_bucket: int = 500_000, ordered: bool = False
) -> DataFrame:
    """Every ``before`` row paired with every ``after`` row of the same taxpayer and district.

    One taxpayer can hold a large share of all rows in every period, so its
    pairs are split over several tasks once they exceed ``pairs_per_bucket``.
    ``ordered`` sorts the pairs by change, largest first (NULL last), for
    display; a global sort builds the pairs twice (once to sample the range
    bounds) and sorts all of them, so it is off for bulk output.
    """
    names = {"cod_contribuyente": "contribuyente", "distrito": "distrito", SERENAZGO: "monto"}
    change = rounded_cents(F.col(f"monto_{after}") - F.col(f"monto_{before}"))
    pairs = compare_periods(
        c, ["cod_contribuyente", "distrito"], "periodo_texto", before, after, SERENAZGO, names, pairs_per_bucket,
        pair_values={"variacion_monto": change},
    )
    out = pairs.select(
        f"contribuyente_{before}", f"distrito_{before}", f"monto_{before}",
        f"contribuyente_{after}", f"distrito_{after}", f"monto_{after}", "variacion_monto",
    )
    return out.orderBy(F.desc_nulls_last("variacion_monto")) if ordered else out


def patrol_change_by_taxpayer(c: DataFrame, before: str = "2024", after: str = "2025") -> DataFrame:
    """Patrol charges of each taxpayer and district in two stored periods, and the change of the total.

    One row per pair with a row in either period, so the result never grows
    beyond the charges.  A period without charges has 0 rows and NULL totals and
    means, and the change is then NULL.  NULL keys form their own group.
    """
    of = {p: F.when(F.col("periodo_texto") == p, F.col(SERENAZGO)) for p in (before, after)}
    out = c.where(F.col("periodo_texto").isin(before, after)).groupBy("cod_contribuyente", "distrito").agg(
        *[F.count_if(F.col("periodo_texto") == p).alias(f"filas_{p}") for p in of],
        *[exact_sum(v).alias(f"total_{p}") for p, v in of.items()],
        *[rounded_mean(v, 2).alias(f"promedio_{p}") for p, v in of.items()],
    )
    totals = {f"total_{p}": F.col(f"total_{p}").cast("double") for p in of}
    change = rnd(F.col(f"total_{after}") - F.col(f"total_{before}"), 2).cast("double")
    return out.withColumn("variacion_total", change).withColumns(totals)


def taxpayer_period_counts(c: DataFrame) -> DataFrame:
    """Rows per taxpayer and stored period, for taxpayers billed in more than one period.

    ``num_periodos`` is the taxpayer's number of periods.  Rows without a
    taxpayer or a period are left out.
    """
    counts = (
        c.where(_not_null("cod_contribuyente", "periodo_texto"))
        .groupBy("cod_contribuyente", "periodo_texto")
        .agg(_rows().alias("filas"))
    )
    return (
        counts.withColumn("num_periodos", F.count(F.lit(1)).over(Window.partitionBy("cod_contribuyente")))
        .where(F.col("num_periodos") > 1)
        .select("cod_contribuyente", _stored_period(), "filas", "num_periodos")
    )


# ---------------------------------------------------------------- windows and rankings

def district_complexity_ranking(c: DataFrame, min_rows: int = 50) -> DataFrame:
    """Rank districts by a complexity index from charge ratios.

    The ranking window runs over the per-district aggregate (one row per
    district), never over the charge rows.
    """
    rows = c.where(_not_null("distrito", SERENAZGO, PARQUE)).select(
        "distrito",
        rounded_quotient(exact(SERENAZGO), exact(PARQUE), 4).alias("_r1"),
        rounded_quotient(exact(RESIDUOS), exact(SERENAZGO), 4).alias("_r2"),
        PCT,
    )
    agg = (
        rows.groupBy("distrito")
        .agg(
            _rows().alias("total_predios"),
            rounded_mean("_r1", 4).alias("ratio_promedio_ser_par"),
            rounded_mean("_r2", 4).alias("ratio_promedio_res_ser"),
            rounded_deviation("_r1", 4).alias("desviacion_ratio"),
            rounded_mean(PCT, 2).alias("promedio_participacion"),
        )
        .where(F.col("total_predios") > min_rows)
    )
    index = rnd(F.col("ratio_promedio_ser_par") * F.col("ratio_promedio_res_ser") * F.col("desviacion_ratio"), 6)
    with_index = agg.withColumn("indice_complejidad", index)
    w = Window.orderBy(F.desc_nulls_last("indice_complejidad"), F.asc_nulls_first("distrito"))
    return with_index.withColumn("ranking", F.row_number().over(w).cast("int")).orderBy("ranking")


def revenue_concentration(c: DataFrame, limit: int = 20) -> DataFrame:
    """Groups with the largest total charges, their share of all and their decile.

    Only the first ``limit`` groups are reported, so their deciles follow from
    their positions and the number of groups: no window runs over all groups.
    """
    groups = (
        c.where(F.col(PARQUE).isNotNull())
        .groupBy("cod_contribuyente", "distrito")
        .agg(
            exact_sum(_row_total()).cast("double").alias("total_contribuyente"),
            _mean(PCT).alias("participacion_promedio"),
            _rows().alias("num_predios"),
        )
    )
    stats = groups.agg(F.struct(F.sum("total_contribuyente").alias("grand"), _rows().alias("groups")).alias("s"))
    order = [F.desc_nulls_last("total_contribuyente"), F.asc_nulls_first("cod_contribuyente"), F.asc_nulls_first("distrito")]
    top = groups.orderBy(*order).limit(limit)
    # The grand total and the number of groups come from one scalar subquery, bound once.
    top = top.withColumn("_s", stats.scalar()).withColumn("_pos", F.row_number().over(Window.orderBy(*order)) - 1)
    return top.select(
        "cod_contribuyente", "distrito", "total_contribuyente", "participacion_promedio", "num_predios",
        rnd(F.try_divide(F.col("total_contribuyente") * 100, F.col("_s.grand")), 4).alias("participacion_total_pct"),
        ntile_of(F.col("_pos"), F.col("_s.groups"), 10).alias("decil"),
    ).orderBy(*order)


# ---------------------------------------------------------------- sorts and top-k

def charges_by_patrol_amount(c: DataFrame) -> DataFrame:
    """All rows by patrol charge, highest first (NULL last)."""
    return sorted_with_ties_in_input_order(c.select("cod_contribuyente", "distrito", SERENAZGO), F.desc_nulls_last(SERENAZGO))


def distinct_park_charges(c: DataFrame) -> DataFrame:
    """Distinct (district, integer year, parks charge) combinations, ordered."""
    return (
        c.where(_not_null("distrito", "periodo", PARQUE))
        .select("distrito", "periodo", F.col(PARQUE).alias("monto_parque"))
        .distinct()
        .orderBy("distrito", F.desc("periodo"), F.desc("monto_parque"))
    )


def top_taxpayers_by_total_charge(c: DataFrame, limit: int | None = 10) -> DataFrame:
    """Taxpayer-district groups with the highest total of all four charges."""
    agg = (
        c.where(F.col(PARQUE).isNotNull())
        .groupBy("cod_contribuyente", "distrito")
        .agg(
            _rows().alias("num_predios"),
            exact_sum(_row_total()).cast("double").alias("monto_total"),
            _mean(PCT).alias("promedio_condominio"),
            F.max("periodo_texto").alias("ultimo_periodo"),
        )
    )
    out = agg.orderBy(F.desc_nulls_last("monto_total"), "cod_contribuyente", "distrito")
    return out.limit(limit) if limit is not None else out
