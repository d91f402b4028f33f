"""Registry of CLI commands. Each is named after its function, with underscores replaced by dashes."""

from quayside.analytics import (
    commodities,
    countries,
    dashboards,
    prices,
    restatement,
    series,
    suppliers,
)
from quayside.models import (
    balancing,
    classification,
    clustering,
    forecasting,
    imputation,
    recommendation,
    sampling,
    sketches,
)
from quayside.plans import (
    corrected_mart,
    corrections,
    document_sync,
    exports,
    intake,
    layers,
    outputs,
    refresh,
    star_schema,
    trend_mart,
    warehouse,
    yearly,
)
from quayside.quality import (
    country_names,
    double_counting,
    outliers,
    profiling,
    rejections,
    salvage,
)
from quayside.sources import catalog, deliveries
from quayside.streaming import corrections as correction_streams
from quayside.streaming import landing, pairing, totals

COMMANDS = (
    refresh.refresh_lake,
    refresh.refresh_from_bronze,
    layers.ingest_bronze,
    layers.build_silver,
    layers.preview_silver,
    layers.build_kpi_marts,
    layers.build_average_mart,
    layers.build_quantity_mart,
    exports.export_country_csv,
    exports.export_trend_csv,
    exports.publish_documents,
    exports.export_fact_documents,
    exports.export_commodity_profiles,
    exports.describe_exports,
    outputs.control_totals,
    outputs.audit_lake_outputs,
    corrected_mart.build_corrected_mart,
    star_schema.load_star_schema,
    star_schema.read_star_schema,
    warehouse.publish_catalog,
    warehouse.catalog_overview,
    warehouse.supplier_report,
    warehouse.register_lake,
    warehouse.query_lake,
    catalog.sync_table,
    yearly.store_by_year,
    yearly.append_by_year,
    yearly.backfill_years,
    yearly.compact_years,
    yearly.declare_by_year,
    corrections.merge_revisions,
    corrections.record_revisions,
    corrections.corrected_silver,
    corrections.build_revision_history,
    trend_mart.start_trend_mart,
    trend_mart.update_trend_mart,
    document_sync.publish_supply_totals,
    document_sync.sync_supply_totals,
    deliveries.scan_deliveries,
    intake.load_new_files,
    intake.quarantine_csv_lines,
    intake.evolve_silver_schema,
    profiling.check_headers,
    profiling.profile_columns,
    rejections.quarantine_rejected_facts,
    rejections.release_quality_gate,
    double_counting.totals_without_subtotals,
    double_counting.latest_figures,
    double_counting.reconcile_world_totals,
    double_counting.reconcile_subtotals,
    salvage.salvage_rejected_values,
    country_names.repair_country_names,
    outliers.flag_value_outliers,
    dashboards.imports_cube,
    dashboards.trend_pivot,
    dashboards.category_value_distribution,
    dashboards.category_totals_by_release,
    series.fill_series_gaps,
    series.moving_series_totals,
    series.fit_series_trends,
    countries.country_yearly_growth,
    countries.region_category_shares,
    countries.successor_country_totals,
    suppliers.top_suppliers_per_commodity,
    suppliers.supplier_concentration,
    suppliers.country_specialisation,
    suppliers.supplier_turnover,
    suppliers.similar_suppliers,
    prices.unit_values,
    prices.import_price_index,
    commodities.commodity_pareto,
    commodities.commodity_tree_rollup,
    commodities.commodity_families,
    restatement.restate_recoded_commodities,
    sketches.build_commodity_sketches,
    sketches.distinct_commodities,
    sketches.approx_value_percentiles,
    sampling.draw_value_sample,
    sampling.estimate_country_totals,
    sampling.stratified_sample,
    balancing.balance_trade_matrix,
    forecasting.forecast_next_year,
    imputation.impute_missing_values,
    classification.classify_commodities,
    clustering.cluster_commodity_trends,
    clustering.similar_commodities,
    recommendation.recommend_suppliers,
    landing.stream_csv_to_bronze,
    landing.stream_silver,
    landing.stream_drop_resent,
    totals.stream_country_documents,
    totals.stream_weekly_intake,
    correction_streams.stream_apply_revisions,
    correction_streams.read_current_figures,
    correction_streams.stream_revision_bursts,
    correction_streams.read_revision_bursts,
    pairing.stream_pair_value_quantity,
)

# These streams keep per-row or per-record state, so they process a backlog in bounded micro-batches.
RATE_LIMITED_STREAMS = (
    landing.stream_drop_resent,
    correction_streams.stream_apply_revisions,
    correction_streams.stream_revision_bursts,
)
