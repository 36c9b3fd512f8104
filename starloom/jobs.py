"""Registry of batch jobs by name. Each job takes a SparkSession and the source directory, and returns a DataFrame."""

from starloom.incremental import orders, products, star
from starloom.mining import baskets, households
from starloom.models import customers as customer_models
from starloom.models import demand, recommendations, shipping, subcategories
from starloom.quality import (
    constraints,
    costs,
    keys,
    profiling,
    reconciliation,
    reloads,
)
from starloom.reports import customers, estimates, sales, timeseries
from starloom.reports import products as product_reports
from starloom.warehouse import (
    conformed,
    drills,
    export,
    loads,
    refresh,
    sql_access,
    staged,
)

JOB_GROUPS = {
    "Loads": (
        refresh.warehouse_refresh,
        loads.dim_date,
        loads.dim_order_channel,
        loads.dim_sales_territory,
        loads.dim_delivery_method,
        loads.dim_payment_method,
        loads.dim_geography,
        loads.dim_geography_collated,
        loads.dim_product,
        loads.dim_customer,
        loads.fact_online_sales,
        sql_access.dim_product_insert_select,
        staged.fact_extract_stage,
        conformed.fact_conformed_load,
        conformed.warehouse_conformed_load,
    ),
    "Increments": (
        products.product_csv_ingest,
        products.dim_product_upsert,
        products.dim_product_history,
        orders.order_headers_merge,
        orders.order_lines_merge,
        orders.fact_incremental_merge,
        orders.fact_snapshot_diff,
        orders.monthly_summary_maintenance,
        star.warehouse_incremental_refresh,
    ),
    "Exports": (
        export.dim_product_csv_export,
        export.warehouse_csv_export,
        export.json_records,
    ),
    "Checks": (
        constraints.check_required_values,
        constraints.check_primary_keys,
        constraints.check_foreign_keys,
        constraints.check_type_bounds,
        reconciliation.reconcile_counts,
        reconciliation.missing_keys_report,
        reconciliation.order_total_reconciliation,
        reconciliation.freight_reconciliation,
        reconciliation.revenue_reconciliation,
        sql_access.adhoc_sql,
        profiling.source_profile,
        profiling.approx_hot_keys,
        costs.cost_history_audit,
        costs.cost_timeline,
        costs.cost_source_coverage,
        keys.geography_ambiguity,
        keys.payment_method_audit,
        keys.country_key_conformance,
        conformed.fact_rejection_report,
    ),
    "Reports": (
        sales.sales_star,
        sales.sales_summary,
        sales.sales_cube,
        sales.channel_comparison,
        product_reports.margin_rollup,
        product_reports.discount_effect,
        product_reports.top_products,
        product_reports.product_abc_classes,
        customers.customer_geography,
        customers.cross_territory_sales,
        customers.customer_rfm,
        customers.cohort_retention,
        timeseries.order_to_ship_calendar,
        timeseries.monthly_revenue_trend,
        timeseries.rolling_territory_sales,
        timeseries.open_order_backlog,
        estimates.approx_distinct_customers,
        estimates.approx_order_value_quantiles,
    ),
    "Mining and models": (
        baskets.basket_pairs,
        baskets.frequent_bundles,
        baskets.product_copurchase_rank,
        households.customer_households,
        subcategories.subcategory_prediction,
        shipping.ship_lag_prediction,
        demand.demand_forecast,
        customer_models.repeat_purchase_prediction,
        customer_models.customer_segments,
        recommendations.product_recommendations,
    ),
    "Drills": (
        drills.warehouse_create,
        drills.warehouse_status,
        drills.dimension_reload_cascade,
        drills.fact_staged_load,
        drills.database_publish,
        drills.warehouse_database_publish,
        reloads.check_idempotent_refresh,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
