"""Available choices for the ``report``, ``audit`` and ``stream`` commands."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from orderlake.lake import Lake
from orderlake.models import categories, forecast
from orderlake.models.recommendations import Recommender
from orderlake.plans import silver
from orderlake.quality import gate, lineage, plausibility, reconciliation, topics
from orderlake.quality.profile import profile_columns
from orderlake.reports import buyers, estimates, fulfilment, products, progress, revenue
from orderlake.schemas import EXPORT_SCHEMAS
from orderlake.streaming.items import OrderLinesStream
from orderlake.streaming.monitors import HourlyStatusCounts, QualityMonitor
from orderlake.streaming.orders import OrdersStream
from orderlake.streaming.overdue import OverdueOrders
from orderlake.warehouse import dimensions, preflight

# Each report takes a lake and the report date.
REPORTS: dict[str, Callable[[Lake, date], DataFrame]] = {
    "daily-revenue": lambda lake, _: revenue.daily_revenue(lake.star()),
    "revenue-by-state-and-category": lambda lake, _: revenue.revenue_by_state_and_category(
        lake.star()
    ),
    "top-products": lambda lake, _: revenue.top_products_per_category(lake.star()),
    "order-value-quantiles": lambda lake, _: estimates.order_value_quantiles(
        lake.star()
    ),
    "seller-scorecard": lambda lake, _: fulfilment.seller_scorecard(lake.star()),
    "delivery-performance": lambda lake, _: fulfilment.delivery_performance(
        lake.star()
    ),
    "freight-lanes": lambda lake, _: fulfilment.freight_lanes(lake.star()),
    "open-orders": lambda lake, as_of: progress.open_orders(
        lake.spark, lake.silver_path, as_of
    ),
    "order-funnel": lambda lake, _: progress.order_funnel(lake.star()),
    "backlog": lambda lake, _: progress.open_order_backlog(lake.star()),
    "status-history": lambda lake, _: progress.status_history(lake.bronze()),
    "order-addresses": lambda lake, _: dimensions.join_address_as_of_purchase(
        lake.silver(), lake.customer_history.read()
    ),
    "cohort-retention": lambda lake, _: buyers.cohort_retention(lake.star()),
    "buyer-scores": lambda lake, as_of: buyers.rfm_scores(lake.star(), as_of),
    "distinct-buyers": lambda lake, _: estimates.distinct_buyers(
        estimates.buyer_sketches(lake.star())
    ),
    "identity-groups": lambda lake, _: buyers.identity_groups(
        lake.export("raw_customers"), lake.export("raw_customer_deltas")
    ),
    "bought-together": lambda lake, _: products.copurchase_pairs(
        lake.export("raw_order_items")
    ),
    "copurchase-rank": lambda lake, _: products.copurchase_rank(
        lake.export("raw_order_items")
    ),
    "recommendations": lambda lake, as_of: Recommender(lake.star(), as_of).recommend(),
    "forecast": lambda lake, as_of: forecast.forecast_orders(
        forecast.daily_orders(lake.star()), as_of
    ),
    "category-suggestions": lambda lake, _: categories.suggest_categories(
        lake.star().dim_product
    ),
}

AUDITS: dict[str, Callable[[Lake], DataFrame]] = {
    "offsets": lambda lake: topics.audit_offsets(lake.bronze()),
    "lateness": lambda lake: topics.measure_lateness(lake.bronze()),
    "duplicates": lambda lake: topics.audit_duplicates(lake.bronze()),
    "field-drift": lambda lake: topics.measure_schema_drift(lake.bronze()),
    "message-counts": lambda lake: silver.count_message_outcomes(lake.bronze()),
    "reconciliation": lambda lake: reconciliation.reconcile_orders(
        lake.silver(), lake.export("raw_orders")
    ),
    "missing-from-gold": lambda lake: lineage.find_orders_missing_from_gold(
        lake.bronze(), lake.export
    ),
    "status-regressions": lambda lake: lineage.find_status_regressions(lake.bronze()),
    "timelines": lambda lake: plausibility.find_timeline_violations(lake.silver()),
    "daily-volume": lambda lake: plausibility.check_daily_volume(lake.silver()),
    "prices": lambda lake: plausibility.find_price_outliers(
        lake.star().fact_order_items
    ),
    "export-profile": lambda lake: profile_columns(
        {name: lake.export(name) for name in EXPORT_SCHEMAS}
    ),
    "failing-values": lambda lake: gate.find_failing_export_values(lake.export),
    "primary-keys": lambda lake: preflight.check_primary_keys(lake.export),
    "foreign-keys": lambda lake: preflight.foreign_keys(lake.star()),
    "text-lengths": lambda lake: preflight.check_string_lengths(lake.star()),
    "type-conversion": lambda lake: preflight.check_type_conversions(lake.export),
}

# Streaming jobs that take a single topic and a dedicated output directory.
STREAMS = {
    "live-orders": OrdersStream,
    "overdue-orders": OverdueOrders,
    "hourly-counts": HourlyStatusCounts,
    "quality-monitor": QualityMonitor,
    "live-lines": OrderLinesStream,
}
