"""Batch jobs. Each takes a SparkSession and a source directory, and returns a DataFrame.

Jobs that also write tables or reports take an ``output_dir``. Each module has a companion ``*_sql`` module
with a reference implementation in plain DuckDB SQL, which the tests compare the job results against.
"""

from fenceline.plans.cleaning import (
    audit_cleaned_properties,
    clean_properties,
    cleaning_funnel,
    error_ratio_before_after,
    export_training_set,
    iqr_fences,
    scale_property_splits,
    split_balance,
    split_properties,
    summarize_properties,
    trim_property_outliers_in_turn,
)
from fenceline.plans.customer_exports import (
    apply_stored_preparation,
    attach_customer_sources,
    customer_csv_rejects,
    infer_csv_types,
    load_customer_csv,
)
from fenceline.plans.customer_segments import (
    assign_held_out_customers,
    customer_cluster_density,
    customer_segment_profiles,
    segment_customers_raw_and_scaled,
)
from fenceline.plans.customers import (
    customer_outlier_rows,
    prepare_customers,
    summarize_customers,
    trim_customer_outliers_at_once,
)
from fenceline.plans.error_analysis import (
    anova_bedroom_error,
    anova_by_label,
    anova_county_error,
    approx_rank_correlations,
    confirm_error_drivers,
    explore_error_drivers,
    levene_county_error,
    property_cluster_error,
    spearman_error_value,
    zip_error_scan_both_ways,
)
from fenceline.plans.error_charts import (
    error_box_stats,
    error_ratio_histogram,
    feature_error_profile,
    histogram_all_columns,
    pearson_matrix,
    value_error_density,
    value_map_grid,
)
from fenceline.plans.extract import (
    acquire_latest_snapshot,
    decode_property_lookups,
    first_snapshot_rows,
)
from fenceline.plans.flowers import (
    choose_cluster_count,
    flower_cluster_species,
    flower_elbow,
    flower_species_density,
    kmeans_from_given_centres,
    minmax_scale_flowers,
    segment_flowers,
    species_scatter_by_cluster,
)
from fenceline.plans.report import exploration_report
from fenceline.plans.roll import (
    approx_distinct_counts,
    approx_frequent_zoning,
    approx_quartiles,
    correlation_triangle,
    csv_round_trip,
    describe_numeric,
    distinct_areas,
    dummy_encode_heating,
    handle_missing_values,
    missing_cells_per_parcel,
    nulls_by_column,
    nulls_by_row,
    parcel_county_and_tract,
    single_unit_homes,
    sparse_column_report,
    split_holdout,
    value_counts,
    value_outliers_within_zip,
)
from fenceline.plans.source_checks import named_table_info, validate_property_sources
from fenceline.plans.transactions import (
    approx_outlier_filter,
    approx_tract_error_quartiles,
    error_histogram,
    exact_error_quantiles,
    mean_error_by_zip,
    repeat_parcel_audit,
    spearman_by_county,
    transaction_error_measures,
    transactions_in_date_order,
    ttest_error_bias,
)
from fenceline.plans.trimming import trim_all_numeric_columns

__all__ = [
    "acquire_latest_snapshot",
    "anova_bedroom_error",
    "anova_by_label",
    "anova_county_error",
    "apply_stored_preparation",
    "approx_distinct_counts",
    "approx_frequent_zoning",
    "approx_outlier_filter",
    "approx_quartiles",
    "approx_rank_correlations",
    "approx_tract_error_quartiles",
    "assign_held_out_customers",
    "attach_customer_sources",
    "audit_cleaned_properties",
    "choose_cluster_count",
    "clean_properties",
    "cleaning_funnel",
    "confirm_error_drivers",
    "correlation_triangle",
    "csv_round_trip",
    "customer_cluster_density",
    "customer_csv_rejects",
    "customer_outlier_rows",
    "customer_segment_profiles",
    "decode_property_lookups",
    "describe_numeric",
    "distinct_areas",
    "dummy_encode_heating",
    "error_box_stats",
    "error_histogram",
    "error_ratio_before_after",
    "error_ratio_histogram",
    "exact_error_quantiles",
    "exploration_report",
    "explore_error_drivers",
    "export_training_set",
    "feature_error_profile",
    "first_snapshot_rows",
    "flower_cluster_species",
    "flower_elbow",
    "flower_species_density",
    "handle_missing_values",
    "histogram_all_columns",
    "infer_csv_types",
    "iqr_fences",
    "kmeans_from_given_centres",
    "levene_county_error",
    "load_customer_csv",
    "mean_error_by_zip",
    "minmax_scale_flowers",
    "missing_cells_per_parcel",
    "named_table_info",
    "nulls_by_column",
    "nulls_by_row",
    "parcel_county_and_tract",
    "pearson_matrix",
    "prepare_customers",
    "property_cluster_error",
    "repeat_parcel_audit",
    "scale_property_splits",
    "segment_customers_raw_and_scaled",
    "segment_flowers",
    "single_unit_homes",
    "sparse_column_report",
    "spearman_by_county",
    "spearman_error_value",
    "species_scatter_by_cluster",
    "split_balance",
    "split_holdout",
    "split_properties",
    "summarize_customers",
    "summarize_properties",
    "transaction_error_measures",
    "transactions_in_date_order",
    "trim_all_numeric_columns",
    "trim_customer_outliers_at_once",
    "trim_property_outliers_in_turn",
    "ttest_error_bias",
    "validate_property_sources",
    "value_counts",
    "value_error_density",
    "value_map_grid",
    "value_outliers_within_zip",
    "zip_error_scan_both_ways",
]
