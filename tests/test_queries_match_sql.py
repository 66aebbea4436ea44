"""Check that queries expressible in plain SQL match their reference SQL on dirty input data."""

import pytest

from quaymart.dashboard import queries as dashboard
from quaymart.ingest import queries as ingest
from quaymart.ml import queries as ml
from quaymart.plans import queries as plans
from quaymart.quality import queries as quality
from quaymart.session import session_setting
from quaymart.streaming import queries as streaming
from quaymart.warehouse import queries as warehouse
from tests.comparison import assert_same_rows
from tests.samples import run_reference_sql

QUERY_BY_STATEMENT = {
    "merge_outcome": ingest.upsert_order_updates,
    "stg_orders": warehouse.stg_orders,
    "stg_customers": warehouse.stg_customers,
    "stg_products": warehouse.stg_products,
    "int_order_enriched": warehouse.int_order_enriched,
    "int_delivery_metrics": warehouse.int_delivery_metrics,
    "dim_date": warehouse.dim_date,
    "dim_customer": warehouse.dim_customer,
    "dim_product": warehouse.dim_product,
    "dim_location": warehouse.dim_location,
    "dim_shipping": warehouse.dim_shipping,
    "fct_order_items": warehouse.fct_order_items,
    "mart_supply_chain_kpi": warehouse.mart_supply_chain_kpi,
    "mart_delivery_performance": warehouse.mart_delivery_performance,
    "mart_sales_profitability": warehouse.mart_sales_profitability,
    "mart_ml_delivery_risk_features": warehouse.mart_ml_delivery_risk_features,
    "mart_executive_summary": warehouse.mart_executive_summary,
    "model_sizes": plans.build_warehouse,
    "publication": plans.publish_warehouse,
    "bi_export_sizes": plans.export_bi_tables,
    "exported_dataset": plans.export_ml_dataset,
    "sample_sizes": plans.export_review_samples,
    "load_rule_results": quality.validate_orders,
    "model_test_results": quality.check_warehouse_models,
    "layer_reconciliation": quality.reconcile_warehouse,
    "kpi_reconciliation": quality.reconcile_kpis,
    "bronze_columns": quality.verify_bronze,
    "layer_integrity": quality.verify_layer_integrity,
    "staged_order_profile": quality.profile_staged_orders,
    "staged_value_frequencies": quality.staged_value_frequencies,
    "panel_sizes": dashboard.refresh_dashboard,
    "filter_options": dashboard.filter_options,
    "filtered_kpis": dashboard.filtered_kpis,
    "kpi_cards": dashboard.kpi_cards,
    "late_trend": dashboard.late_trend,
    "mode_sla": dashboard.mode_sla,
    "status_share": dashboard.status_share,
    "market_mode_heatmap": dashboard.market_mode_heatmap,
    "shipping_gap": dashboard.shipping_gap,
    "action_priorities": dashboard.action_priorities,
    "order_risk_rollup": dashboard.order_risk_rollup,
    "order_risk_bands": dashboard.order_risk_bands,
    "risk_drivers": dashboard.risk_drivers,
    "insight_summary": dashboard.insight_summary,
    "market_sales_trend": dashboard.market_sales_trend,
    "margin_vs_discount": dashboard.margin_vs_discount,
    "category_tree": dashboard.category_tree,
    "top_products": dashboard.top_products,
    "market_summary": dashboard.market_summary,
    "market_risk_orders": dashboard.market_risk_orders,
    "monthly_financials": dashboard.monthly_financials,
    "health_flags": dashboard.health_flags,
    "monthly_scorecard": dashboard.monthly_scorecard,
    "assistant_context": dashboard.assistant_context,
    "target_distribution": ml.target_distribution,
    "missing_values": ml.missing_values,
    "engineered_features": ml.engineered_features,
    "typical_order": ml.baseline_order,
    "unseen_categories": ml.unseen_categories,
    "threshold_sweep": ml.threshold_sweep,
    "roc_areas": ml.roc_auc_by_candidate,
    "roc_curve_points": ml.roc_curve_points,
    "selected_thresholds": ml.select_thresholds,
    "candidate_ranking": ml.rank_candidates,
    "final_test_metrics": ml.final_test_metrics,
    "class_report": ml.class_metrics_report,
    "summary_bias": dashboard.summary_bias,
    "first_staged_items": quality.first_staged_items,
    "practical_candidates": ml.practical_candidates,
    "final_confusion_matrix": ml.final_confusion_matrix,
    "delivery_destinations": streaming.validated_load,
    "market_month_kpis": streaming.market_month_kpis,
    "late_risk_alerts": streaming.late_risk_alerts,
}

# Queries that switch execution strategy when their inputs are too large to broadcast or to sort in one task.
SIZE_DEPENDENT = (
    "fct_order_items",
    "mart_sales_profitability",
    "staged_value_frequencies",
    "filtered_kpis",
    "encoded_new_orders",
    "unseen_categories",
    "roc_areas",
    "roc_curve_points",
    "scenario_scores",
)


@pytest.mark.parametrize("name", ["int_delivery_metrics", "dim_date"])
def test_results_are_independent_of_session_time_zone(spark, small_dir, name):
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        assert_same_rows(
            QUERY_BY_STATEMENT[name](spark, small_dir),
            run_reference_sql(small_dir, name),
        )


def test_incremental_summary_refresh_matches_full_recompute(spark, untidy_dir):
    expected = run_reference_sql(
        untidy_dir, "mart_executive_summary", bronze="merged_orders"
    )
    assert_same_rows(plans.refresh_executive_summary(spark, untidy_dir), expected)
