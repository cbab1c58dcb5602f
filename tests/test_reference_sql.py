"""Each query with reference SQL must return exactly what the SQL returns."""

import pytest

from compare import assert_same
from storeloom.plans import (
    aftersales,
    analysis,
    assortment,
    attribution,
    bronze,
    checks,
    dimensions,
    gold,
    identity,
    kpis,
    marketplace,
    marts,
    payments,
    profiling,
    rebuild,
    reports,
    silver,
)
from storeloom.streaming import ingest

CASES = {
    "kpi_gsv": (marts.kpi_gsv, kpis.GROSS_SALE_VALUE_SQL),
    "kpi_ncr": (marts.kpi_ncr, kpis.NET_CONFIRMED_REVENUE_SQL),
    "kpi_confirmed_gmv": (marts.kpi_confirmed_gmv, kpis.CONFIRMED_GMV_BY_PHASE_SQL),
    "kpi_revenue_leakage": (marts.kpi_revenue_leakage, kpis.REVENUE_LEAKAGE_SQL),
    "kpi_gross_margin_by_channel": (marts.kpi_gross_margin_by_channel, kpis.GROSS_MARGIN_BY_CHANNEL_SQL),
    "kpi_net_margin_after_fulfilment": (marts.kpi_net_margin_after_fulfilment, kpis.NET_MARGIN_SQL),
    "kpi_estimated_classified_gmv": (marts.kpi_estimated_classified_gmv, kpis.ESTIMATED_CLASSIFIED_GMV_SQL),
    "kpi_campaign_incremental_revenue": (
        marts.kpi_campaign_incremental_revenue,
        kpis.CAMPAIGN_INCREMENTAL_REVENUE_SQL,
    ),
    "silver_web_orders": (silver.silver_web_orders, silver.SILVER_WEB_ORDERS_SQL),
    "silver_till_transactions": (silver.silver_till_transactions, silver.SILVER_TILL_TRANSACTIONS_SQL),
    "silver_payments": (silver.silver_payments, silver.SILVER_PAYMENTS_SQL),
    "silver_returns": (silver.silver_returns, silver.SILVER_RETURNS_SQL),
    "silver_warehouse_snapshots": (silver.silver_warehouse_snapshots, silver.SILVER_WAREHOUSE_SNAPSHOTS_SQL),
    "silver_inventory_movements": (silver.silver_inventory_movements, silver.SILVER_INVENTORY_MOVEMENTS_SQL),
    "silver_listing_events": (silver.silver_listing_events, silver.SILVER_LISTING_EVENTS_SQL),
    "silver_listings": (silver.silver_listings, silver.SILVER_LISTINGS_SQL),
    "silver_store_snapshots": (silver.silver_store_snapshots, silver.SILVER_STORE_SNAPSHOTS_SQL),
    "silver_deliveries": (silver.silver_deliveries, silver.SILVER_DELIVERIES_SQL),
    "fact_ecommerce_order_line": (gold.fact_ecommerce_order_line, gold.ECOMMERCE_ORDER_LINES_SQL),
    "fact_store_sale_line": (gold.fact_store_sale_line, gold.STORE_SALE_LINES_SQL),
    "fact_return_line": (gold.fact_return_line, gold.RETURN_LINES_SQL),
    "fact_web_session": (gold.fact_web_session, gold.WEB_SESSIONS_SQL),
    "fact_inventory_transaction": (gold.fact_inventory_transaction, gold.INVENTORY_TRANSACTIONS_SQL),
    "dim_product": (gold.dim_product, gold.DIM_PRODUCT_SQL),
    "dim_customer_scd2": (gold.dim_customer_scd2, gold.CUSTOMER_VERSIONS_SQL),
    "kpi_atp_sku_loc_date": (marts.kpi_atp_sku_loc_date, kpis.ATP_BY_SKU_LOCATION_DATE_SQL),
    "kpi_stockout_rate": (marts.kpi_stockout_rate, kpis.STOCKOUT_RATE_SQL),
    "kpi_oversell_count": (marts.kpi_oversell_count, kpis.OVERSELL_COUNT_SQL),
    "kpi_return_to_restock_cycle_time": (marts.kpi_return_to_restock_cycle_time, kpis.RETURN_TO_RESTOCK_CYCLE_SQL),
    "kpi_open_box_conversion_rate": (marts.kpi_open_box_conversion_rate, kpis.OPEN_BOX_CONVERSION_SQL),
    "kpi_boris_count": (marts.kpi_boris_count, kpis.BORIS_COUNT_SQL),
    "kpi_cart_abandonment_rate": (marts.kpi_cart_abandonment_rate, kpis.CART_ABANDONMENT_SQL),
    "kpi_checkout_conversion_rate": (marts.kpi_checkout_conversion_rate, kpis.CHECKOUT_CONVERSION_SQL),
    "kpi_active_listing_count": (marts.kpi_active_listing_count, kpis.ACTIVE_LISTINGS_SQL),
    "kpi_listing_contact_rate": (marts.kpi_listing_contact_rate, kpis.LISTING_CONTACT_RATE_SQL),
    "kpi_browse_online_buy_in_store_rate": (
        marts.kpi_browse_online_buy_in_store_rate,
        kpis.BROWSE_ONLINE_BUY_IN_STORE_SQL,
    ),
    "kpi_browse_online_contact_classified_rate": (
        marts.kpi_browse_online_contact_classified_rate,
        kpis.BROWSE_ONLINE_CONTACT_CLASSIFIED_SQL,
    ),
    "fact_order_fulfilment": (gold.fact_order_fulfilment, gold.ORDER_FULFILMENT_SQL),
    "fact_web_page_event": (gold.fact_web_page_event, gold.WEB_PAGE_EVENTS_SQL),
    "fact_classified_listing_snapshot": (gold.fact_classified_listing_snapshot, gold.LISTING_SNAPSHOT_SQL),
    "fact_seller_performance_snapshot": (gold.fact_seller_performance_snapshot, gold.SELLER_WEEKS_SQL),
    "kpi_bopis_pickup_readiness_time": (marts.kpi_bopis_pickup_readiness_time, kpis.BOPIS_READINESS_SQL),
    "kpi_payment_failure_rate": (marts.kpi_payment_failure_rate, kpis.PAYMENT_FAILURE_SQL),
    "attribution_bridge": (attribution.attribution_bridge, attribution.LAST_TOUCH_ATTRIBUTION_SQL),
    "campaign_attribution": (attribution.campaign_attribution, attribution.CAMPAIGN_ATTRIBUTION_SQL),
    "unreferenced_pick_candidates": (attribution.unreferenced_pick_candidates, attribution.UNREFERENCED_PICKS_SQL),
    "link_hashed_identities": (identity.link_hashed_identities, identity.HASHED_IDENTITY_LINKS_SQL),
    "normalise_contacts": (identity.normalise_contacts, identity.NORMALISED_CONTACTS_SQL),
    "customer_record_upsert": (identity.customer_record_upsert, identity.CURRENT_CUSTOMER_RECORDS_SQL),
    "listing_rings": (marketplace.listing_rings, marketplace.LISTING_RINGS_SQL),
    "match_products": (marketplace.match_products, marketplace.TOKEN_MATCH_SQL),
    "catalogue_match": (marketplace.catalogue_match, marketplace.EDIT_MATCH_SQL),
    "revenue_waterfall": (reports.revenue_waterfall, reports.REVENUE_WATERFALL_SQL),
    "campaign_lift": (reports.campaign_lift, reports.CAMPAIGN_LIFT_SQL),
    "journey_funnel": (reports.journey_funnel, reports.JOURNEY_FUNNEL_SQL),
    "top_moving_skus": (reports.top_moving_skus, reports.TOP_MOVING_SKUS_SQL),
    "check_temporal": (checks.check_temporal, checks.UNCORRECTED_DRIFT_SQL),
    "check_additive": (checks.check_additive, checks.ADDITIVE_BREAKS_SQL),
    "semi_additive_rollup": (checks.semi_additive_rollup, checks.SEMI_ADDITIVE_ROLLUP_SQL),
    "check_inventory_balance": (checks.check_inventory_balance, checks.INVENTORY_BALANCE_SQL),
    "orphan_rows": (profiling.orphan_rows, profiling.ORPHAN_COUNTS_SQL),
    "dim_static_lookups": (gold.dim_static_lookups, gold.STATIC_LOOKUPS_SQL),
    "fact_store_inventory_snapshot": (gold.fact_store_inventory_snapshot, gold.STORE_SNAPSHOT_FACT_SQL),
    "fact_order_header": (gold.fact_order_header, gold.ORDER_HEADER_SQL),
    "kpi_on_time_delivery_rate": (marts.kpi_on_time_delivery_rate, kpis.ON_TIME_DELIVERY_SQL),
    "kpi_inventory_accuracy_rate": (marts.kpi_inventory_accuracy_rate, kpis.INVENTORY_ACCURACY_SQL),
    "kpi_relisting_rate": (marts.kpi_relisting_rate, kpis.RELISTING_RATE_SQL),
    "kpi_duplicate_listing_inflation_factor": (
        marts.kpi_duplicate_listing_inflation_factor,
        kpis.DUPLICATE_LISTING_INFLATION_SQL,
    ),
    "kpi_validated_report_rate": (marts.kpi_validated_report_rate, kpis.VALIDATED_REPORT_RATE_SQL),
    "check_period_coverage": (checks.check_period_coverage, checks.PERIOD_COVERAGE_CHECK_SQL),
    "anomaly_discovery_summary": (reports.anomaly_discovery_summary, reports.ANOMALY_DISCOVERY_SQL),
    "profile_columns": (profiling.profile_columns, profiling.COLUMN_PROFILE_SQL),
    "bronze_ingest": (bronze.bronze_ingest, bronze.BRONZE_ROW_COUNTS_SQL),
    "bronze_manifest_check": (bronze.bronze_manifest_check, bronze.SOURCE_MANIFEST_CHECK_SQL),
    "discover_foreign_keys": (profiling.discover_foreign_keys, profiling.FOREIGN_KEY_CANDIDATES_SQL),
    "silver_quality_report": (reports.silver_quality_report, reports.SILVER_QUALITY_REPORT_SQL),
    "check_completeness": (checks.check_completeness, checks.COMPLETENESS_SQL),
    "check_grain": (checks.check_grain, checks.GRAIN_SQL),
    "check_date_key_integrity": (checks.check_date_key_integrity, checks.DATE_KEY_INTEGRITY_SQL),
    "check_certainty_complete": (checks.check_certainty_complete, checks.CERTAINTY_COMPLETE_SQL),
    "check_certainty_segregation": (checks.check_certainty_segregation, checks.CERTAINTY_SEGREGATION_SQL),
    "quarantine_split": (rebuild.quarantine_split, rebuild.QUARANTINE_SPLIT_SQL),
    "fact_warehouse_inventory_snapshot": (gold.fact_warehouse_inventory_snapshot, gold.WAREHOUSE_SNAPSHOT_FACT_SQL),
    "fact_classified_listing_event": (gold.fact_classified_listing_event, gold.LISTING_EVENT_FACT_SQL),
    "fact_customer_review": (aftersales.fact_customer_review, aftersales.REVIEW_FACT_SQL),
    "fact_customer_complaint": (aftersales.fact_customer_complaint, aftersales.COMPLAINT_FACT_SQL),
    "fact_payment": (payments.fact_payment, payments.PAYMENT_FACT_SQL),
    "fact_refund": (payments.fact_refund, payments.REFUND_FACT_SQL),
    "payment_reconciliation": (payments.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    "revenue_restatement": (payments.revenue_restatement, payments.REVENUE_RESTATEMENT_SQL),
    "dim_store": (dimensions.dim_store, dimensions.STORES_SQL),
    "dim_promotion": (dimensions.dim_promotion, dimensions.PROMOTIONS_SQL),
    "sales_hierarchy_rollup": (analysis.sales_hierarchy_rollup, analysis.SALES_HIERARCHY_SQL),
    "abandonment_by_stock": (analysis.abandonment_by_stock, analysis.CARTS_BY_STOCK_SQL),
    "store_stock_interpolated": (analysis.store_stock_interpolated, analysis.INTERPOLATED_STOCK_SQL),
    "frequently_bought_together": (assortment.frequently_bought_together, assortment.BOUGHT_TOGETHER_SQL),
    "store_stock_cover": (assortment.store_stock_cover, assortment.STORE_STOCK_COVER_SQL),
    "listing_bursts": (marketplace.listing_bursts, marketplace.LISTING_BURSTS_SQL),
    "discover_renamed_keys": (profiling.discover_renamed_keys, profiling.RENAMED_KEYS_SQL),
    "check_status_codes": (checks.check_status_codes, checks.STATUS_CODES_SQL),
    "movement_stream_ingest": (ingest.movement_stream_ingest, ingest.MOVEMENT_STREAM_FINAL_SQL),
    "clickstream_session_stream": (ingest.clickstream_session_stream, ingest.SESSION_STREAM_FINAL_SQL),
    "listing_activity_stream": (ingest.listing_activity_stream, ingest.LISTING_ACTIVITY_FINAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), root, sql)
