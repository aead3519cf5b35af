"""Whole report runs: every applicant or charge report, in the order the analysis presents them.

A run loads and registers the source tables and the reusable views, then
computes each report and writes it as parquet below one output folder.  It
returns one row per report with its position, row count and location, so a
caller can check the run without pulling any report to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from padron.plans import admissions as adm
from padron.plans import enrichment as enr
from padron.plans import municipal as mun

Report = tuple[str, Callable[[DataFrame], DataFrame]]

# Applicant reports in the order the analysis presents them.
ADMISSIONS_REPORTS: Sequence[Report] = (
    ("count_by_programme_route_sex", adm.count_by_programme_route_sex),
    ("fees_by_place_and_year", adm.fees_by_place_and_year),
    ("origin_to_school_flows", adm.origin_to_school_flows),
    ("literacy_by_sex_region", adm.literacy_by_sex_region),
    ("disability_by_age_band", adm.disability_by_age_band),
    ("fee_stats_by_programme", adm.fee_stats_by_programme),
    ("age_stats_by_region", adm.age_stats_by_region),
    ("age_profile", adm.age_profile),
    ("fee_profile", adm.fee_profile),
    ("share_by_sex_region", adm.share_by_sex_region),
    ("fee_gap_by_sex", adm.fee_gap_by_sex),
    ("programme_diversity", adm.programme_diversity),
    ("age_variation_by_route", adm.age_variation_by_route),
    ("programme_competition", adm.programme_competition),
    ("applicant_profiles", adm.applicant_profiles),
    ("applicant_fees", adm.applicant_fees),
    ("civil_engineering_fee_age_filter", adm.civil_engineering_fee_age_filter),
    ("women_without_disability_in_three_regions", adm.women_without_disability_in_regions),
    ("applications_by_fee_then_age", adm.applications_by_fee_then_age),
    ("applications_by_region_programme", adm.applications_by_region_programme),
    ("count_by_programme", adm.count_by_programme),
    ("count_by_region_sex", adm.count_by_region_sex),
    ("young_applicants_by_route", adm.young_applicants_by_route),
    ("mean_age_by_programme", adm.mean_age_by_programme),
    ("mean_paid_fee_by_region", adm.mean_paid_fee_by_region),
    ("overall_age_fee_means", adm.overall_age_fee_means),
    ("programme_summary", adm.programme_summary),
    ("region_summary", adm.region_summary),
    ("high_fee_applicants", adm.high_fee_applicants),
    ("sex_route_counts", adm.sex_route_counts),
    ("applicants_with_programme_stats", adm.applicants_with_programme_stats),
    ("applicants_with_region_stats", adm.applicants_with_region_stats),
    ("high_fee_with_programme_context", adm.high_fee_with_programme_context),
    ("programme_sex_comparison", adm.programme_sex_comparison),
    ("route_sex_grid", adm.route_sex_grid),
    ("programme_text_features", enr.programme_text_features),
    ("fee_age_numeric_features", enr.fee_age_numeric_features),
    ("application_date_features", enr.application_date_features),
    ("fee_window_metrics", adm.fee_window_metrics),
    ("nested_applicant_records", enr.nested_applicant_records),
    ("geographic_view", adm.geographic_view),
    ("academic_view", adm.academic_view),
    ("skills_view", adm.skills_view),
    ("age_vs_local_area_top15", adm.age_vs_local_area),
    ("programme_route_fee_comparison", adm.programme_route_fee_comparison),
    ("language_profile_by_programme", adm.language_profile_by_programme),
    ("fee_vs_region_and_programme_top20", adm.fee_vs_region_and_programme),
    ("top_payers_by_region_and_programme", adm.top_payers_by_region_and_programme),
    ("location_breakdown", adm.location_breakdown),
    ("academic_demographics", adm.academic_demographics),
    ("regional_language_profiles", adm.regional_language_profiles),
    ("fee_tiers_by_year", adm.fee_tiers_by_year),
    ("inclusion_groups", adm.inclusion_groups),
    ("inclusion_score_top25", adm.inclusion_score),
    ("fee_percentiles_top30", adm.fee_percentiles),
    ("competitiveness_index", adm.competitiveness_index),
    ("priority_scorecard_top30", adm.priority_scorecard),
    ("applicant_segments_top40", adm.applicant_segments),
)

# Charge reports in the order the analysis presents them.
MUNICIPAL_REPORTS: Sequence[Report] = (
    ("top_taxpayers_by_total_charge", mun.top_taxpayers_by_total_charge),
    ("patrol_net_by_district_period", mun.patrol_net_by_district_period),
    ("collection_efficiency_top_taxpayers", mun.collection_efficiency),
    ("charge_extremes_by_district", mun.charge_extremes_by_district),
    ("waste_charge_stats", mun.waste_charge_stats),
    ("waste_charge_stats_by_district", mun.waste_charge_stats_by_district),
    ("district_complexity_ranking", mun.district_complexity_ranking),
    ("revenue_concentration_top20", mun.revenue_concentration),
    ("efficiency_by_period", mun.efficiency_by_period),
    ("charge_columns", mun.charge_columns),
    ("jesus_maria_high_patrol_charges", mun.district_high_patrol_charges),
    ("recent_park_charges", mun.recent_park_charges),
    ("charges_by_patrol_amount", mun.charges_by_patrol_amount),
    ("distinct_park_charges", mun.distinct_park_charges),
    ("count_by_district", mun.count_by_district),
    ("count_by_period", mun.count_by_period),
    ("busy_district_periods", mun.busy_district_periods),
    ("mean_charges_by_district", mun.mean_charges_by_district),
    ("mean_charges_by_period", mun.mean_charges_by_period),
    ("taxpayer_patrol_vs_district_mean", mun.taxpayer_patrol_vs_district_mean),
    ("multi_period_taxpayers", mun.multi_period_taxpayers),
    ("patrol_change_2024_to_2025", mun.patrol_change),
)

RUN_SCHEMA = StructType(
    [
        StructField("orden", IntegerType(), False),
        StructField("reporte", StringType(), False),
        StructField("filas", LongType(), False),
        StructField("ruta", StringType(), False),
    ]
)


def run_reports(spark: SparkSession, table: DataFrame, reports: Sequence[Report], out_dir: str) -> DataFrame:
    """Compute each report over ``table``, write it to ``out_dir/<name>``, and summarise.

    Reports run one after another, each as its own Spark job; the row count
    is read back from the written files' metadata.
    """
    summary = []
    for i, (name, build) in enumerate(reports, start=1):
        path = f"{out_dir}/{name}"
        build(table).write.mode("overwrite").parquet(path)
        summary.append((i, name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, RUN_SCHEMA)
