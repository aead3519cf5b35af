"""Statements and reviews of the municipal charges, with districts in plain spelling.

Amounts are added and compared as decimals, so no result depends on the order
of rows.  NaN and infinite amounts count as missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.columns import exact, exact_sum, rounded_quotient
from padron.functions.text import plain_name
from padron.operators.ranking import join_null_safe, value_histogram

CHARGES = ("monto_parque_jardin", "monto_serenazgo", "monto_residuos_solidos", "monto_barrido_calles")
DISCOUNTS = ("descuento_tope_serenazgo", "descuento_tope__parque_jardin")


def with_plain_districts(c: DataFrame) -> DataFrame:
    """Typed charges with districts in plain spelling and only finite amounts."""
    finite = {m: F.when(F.abs(m) < float("inf"), F.col(m)) for m in (*CHARGES, *DISCOUNTS)}
    return c.withColumns({"distrito": plain_name(F.col("distrito")), **finite})


def _total(amounts: tuple[str, ...]) -> Column:
    """The sum of several columns over a group; missing amounts count as 0."""
    return sum((F.coalesce(exact_sum(m), F.lit(0)) for m in amounts[1:]), F.coalesce(exact_sum(amounts[0]), F.lit(0)))


def _cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def annual_charge_statement(c: DataFrame) -> DataFrame:
    """Billed, discounted and net amounts per district and year, with subtotals and the grand total.

    ``nivel`` names the level; a column that a level adds up over is NULL.
    Rows are first added up per taxpayer, so that every level, the grand total
    included, counts taxpayers and adds amounts from these sums.
    """
    names = dict(zip(("parque", "serenazgo", "residuos", "barrido"), CHARGES))
    per = with_plain_districts(c).groupBy("distrito", "periodo", "cod_contribuyente").agg(
        F.count(F.lit(1)).alias("filas"),
        *[_total((column,)).cast("decimal(28,6)").alias(name) for name, column in names.items()],
        _total(DISCOUNTS).cast("decimal(28,6)").alias("descuentos"),
    )
    billed = [F.coalesce(F.sum(name), F.lit(0)) for name in names]
    discounts = F.coalesce(F.sum("descuentos"), F.lit(0))
    results = [
        F.coalesce(F.sum("filas"), F.lit(0)).alias("filas"),
        F.count_distinct("cod_contribuyente").alias("contribuyentes"),
        *[_cents(amount).alias(name) for name, amount in zip(names, billed)],
        _cents(discounts).alias("descuentos"),
        _cents(sum(billed[1:], billed[0]) - discounts).alias("neto"),
    ]
    level = F.element_at(F.array(*map(F.lit, ("DISTRITO_PERIODO", "DISTRITO", "PERIODO", "TOTAL"))), F.col("_level").cast("int") + 1)
    groups = per.cube("distrito", "periodo").agg(F.grouping_id().alias("_level"), *results).where("_level < 3")
    # Grouping sets give no row for an empty table; a plain aggregate gives the total even then.
    total = per.agg(F.lit(3).alias("_level"), *results).withColumns(
        {"distrito": F.lit(None).cast("string"), "periodo": F.lit(None).cast("int")})
    both = groups.unionByName(total)
    return both.select(level.alias("nivel"), *[name for name in both.columns if name != "_level"])


def taxpayer_billing_spells(c: DataFrame) -> DataFrame:
    """Each taxpayer's unbroken runs of billed years, and the unbilled years before each.

    Rows are counted per taxpayer and year first, so the windows see one row a year.
    """
    years = c.where("periodo IS NOT NULL").groupBy("cod_contribuyente", "periodo").agg(F.count(F.lit(1)).alias("filas"))
    by_year = Window.partitionBy("cod_contribuyente").orderBy("periodo")
    runs = years.withColumn("_run", F.col("periodo") - F.row_number().over(by_year))
    spells = runs.groupBy("cod_contribuyente", "_run").agg(
        F.min("periodo").alias("desde"), F.max("periodo").alias("hasta"), F.sum("filas").alias("filas"))
    in_order = Window.partitionBy("cod_contribuyente").orderBy("desde")
    return spells.select(
        "cod_contribuyente",
        F.row_number().over(in_order).cast("long").alias("tramo"),
        F.count(F.lit(1)).over(Window.partitionBy("cod_contribuyente")).alias("tramos"),
        "desde",
        "hasta",
        "filas",
        (F.col("desde") - F.lag("hasta").over(in_order) - 1).alias("anios_sin_cobro"),
    )


def taxpayer_yearly_changes(c: DataFrame) -> DataFrame:
    """Each taxpayer's charges per district and year beside those of the year before.

    ``estado`` tells who is new (ALTA), gone (CESE), or billed more, less or the
    same (SUBE, BAJA, IGUAL).  Each yearly sum is counted for its own year and
    for the next one; both meet in one grouping, without a join.
    """
    keys = ("cod_contribuyente", "distrito", "periodo")
    yearly = with_plain_districts(c).where("periodo IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("filas"),
        F.coalesce(exact_sum("monto_serenazgo"), F.lit(0)).cast("decimal(28,6)").alias("serenazgo"),
        F.count("monto_serenazgo").alias("valores"),
        _total(CHARGES).cast("decimal(28,6)").alias("total"),
    )
    measures = ("filas", "serenazgo", "valores", "total")
    span = yearly.agg(F.min("periodo").alias("first"), F.max("periodo").alias("last"))
    twice = yearly.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("periodo", F.col("periodo") + F.col("_later"))
    sides = twice.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("_later") == later, F.col(m))), F.lit(0)).alias(m + suffix)
        for m in measures for later, suffix in ((1, "_antes"), (0, ""))
    ])
    within = (F.col("periodo") > span.select("first").scalar()) & (F.col("periodo") <= span.select("last").scalar())
    mean = lambda side: rounded_quotient(
        F.col("serenazgo" + side).cast("decimal(28,6)"), F.col("valores" + side), 2).cast("double").alias("media_serenazgo" + side)
    change = F.col("total") - F.col("total_antes")
    state = (
        F.when(F.col("filas_antes") == 0, "ALTA").when(F.col("filas") == 0, "CESE")
        .when(change > 0, "SUBE").when(change < 0, "BAJA").otherwise("IGUAL"))
    return sides.where(within).select(
        *keys, "filas_antes", "filas",
        *[_cents(F.col(m)).alias(m) for m in ("serenazgo_antes", "serenazgo")],
        mean("_antes"), mean(""),
        *[_cents(F.col(m)).alias(m) for m in ("total_antes", "total")],
        _cents(F.col("serenazgo") - F.col("serenazgo_antes")).alias("variacion_serenazgo"),
        _cents(change).alias("variacion"),
        state.alias("estado"),
    )


def unusually_high_charges(c: DataFrame, factor: float = 3) -> DataFrame:
    """Charges above the upper quartile of comparable rows by more than ``factor`` interquartile ranges.

    Rows are comparable if they agree in district, year and ownership share.
    The quartiles are found among counted amounts: their number depends on how
    many different amounts are billed, not on the rows.
    """
    group = ("distrito", "periodo", "porcentaje_condominio")
    amounts = F.explode(F.array(*[F.struct(F.lit(m).alias("concepto"), F.col(m).alias("monto")) for m in CHARGES]))
    rows = (
        with_plain_districts(c).select("cod_contribuyente", *group, amounts.alias("_charge"))
        .select("cod_contribuyente", *group, "_charge.*").where("monto IS NOT NULL"))
    by = (*group, "concepto")
    counted = value_histogram(rows, "monto", by)
    value_at = lambda place: F.max(F.when((F.col("_ahead") <= place) & (place < F.col("_ahead") + F.col("_ties")), exact("monto")))
    quarter = lambda i: F.floor(F.col("_n") * i / 4)
    limits = counted.groupBy(*by).agg(value_at(quarter(1)).alias("q1"), value_at(quarter(3)).alias("q3"), F.max("_n").alias("comparables"))
    limits = limits.select(
        *by, (F.col("q3") + F.lit(Decimal(str(factor))) * (F.col("q3") - F.col("q1"))).alias("_limit"), "comparables")
    return join_null_safe(rows, limits, by).where(exact("monto") > F.col("_limit")).select(
        "cod_contribuyente", *by, "monto", F.col("_limit").cast("double").alias("limite"), "comparables")
