"""Registry of jobs that can be run by name. Each takes a Spark session and a folder, and returns a DataFrame."""

from cardmart.detection import cards as card_signals
from cardmart.detection import networks, repeats, spending
from cardmart.models import anomalies, segments
from cardmart.models import fraud as fraud_models
from cardmart.plans import (
    bronze,
    dimensions,
    fact_variants,
    facts,
    full_load,
    gold,
    history,
    ingest,
    marts,
    silver,
)
from cardmart.quality import (
    audit,
    configured_rules,
    drift,
    monitoring,
    profile,
    reconciliation,
)
from cardmart.reports import (
    cards,
    currencies,
    customers,
    estimates,
    executive,
    fraud,
    governance,
    hindsight,
    merchants,
)
from cardmart.streaming import fraud as fraud_streams
from cardmart.streaming import loads as load_streams
from cardmart.streaming import quality as quality_streams

JOB_GROUPS = {
    "Landing and bronze": (
        ingest.ingest_configured_sources,
        bronze.bronze_customers,
        bronze.bronze_cards,
        bronze.bronze_merchants,
        bronze.bronze_transactions,
        bronze.bronze_csv_files,
        ingest.bronze_configured_load,
    ),
    "Silver": (
        silver.silver_customers,
        silver.silver_cards,
        silver.silver_merchants,
        silver.silver_transactions,
        silver.silver_dates,
        silver.silver_partner_transactions,
    ),
    "Gold": (
        gold.gold_create_tables,
        dimensions.gold_dim_date,
        dimensions.gold_dim_customer,
        dimensions.gold_dim_card,
        dimensions.gold_dim_merchant,
        facts.gold_fact_transactions,
        full_load.warehouse_full_run,
        gold.warehouse_restart,
        marts.daily_summary_refresh,
        marts.star_flat_export,
    ),
    "Other ways to keep history and facts": (
        history.scd2_merge_existing,
        history.scd2_null_safe,
        history.scd2_overwrite_untracked,
        history.scd2_close_deleted,
        history.scd2_repair_history,
        fact_variants.dense_surrogate_keys,
        fact_variants.fact_point_in_time,
        fact_variants.fact_upsert_corrections,
        fact_variants.fact_late_key_repair,
    ),
    "Quality": (
        audit.quality_report,
        audit.audit_layer_row_counts,
        audit.audit_null_keys,
        audit.audit_duplicate_keys,
        audit.audit_invalid_values,
        audit.audit_unmatched_keys,
        audit.audit_scd2_integrity,
        governance.governance_scorecard,
        configured_rules.configured_quality_rules,
        profile.column_profile,
        profile.audit_landing_files,
        reconciliation.rejected_rows,
        reconciliation.source_file_audit_trail,
        reconciliation.correction_impact,
        drift.dimension_change_history,
        drift.card_extract_changes,
        drift.stale_dimension_values,
        drift.orphan_references,
        monitoring.arrival_delays,
        monitoring.fraud_score_drift,
    ),
    "Reports": (
        executive.executive_kpis,
        executive.revenue_trend,
        executive.fraud_rate_trend,
        currencies.revenue_in_home_currency,
        hindsight.star_then_and_now,
        customers.customer_segments,
        customers.top_customers,
        customers.customer_value_scores,
        customers.customer_cohort_retention,
        customers.customer_history_sample,
        customers.customer_audit_trail,
        customers.customer_relocations,
        cards.card_tier_moves,
        cards.card_holder_timeline,
        cards.card_portfolio_snapshots,
        cards.card_limit_usage,
        fraud.fraud_summary,
        fraud.fraud_patterns,
        fraud.high_risk_transactions,
        fraud.risk_gauge,
        fraud.fraud_by_hour,
        fraud.fraud_threshold_sweep,
        fraud.review_outcomes,
        fraud.fraud_score_power,
        merchants.merchant_performance,
        merchants.spend_category_mix,
        merchants.weekend_trend,
        merchants.merchant_reclassification_effect,
        merchants.misrated_merchants,
        estimates.approx_active_customers,
        estimates.approx_amount_percentiles,
        estimates.approx_heavy_merchants,
    ),
    "Detection": (
        card_signals.card_velocity_alerts,
        card_signals.card_city_hops,
        card_signals.unusable_card_transactions,
        card_signals.dormant_card_wakeups,
        card_signals.card_hold_backtest,
        spending.amount_outliers,
        spending.common_purchase_points,
        spending.refund_matching,
        repeats.duplicate_charges,
        networks.fraud_rings,
        networks.customer_identity_groups,
        networks.fraud_risk_spread,
    ),
    "Models": (
        fraud_models.fraud_classifier,
        fraud_models.fraud_score_estimate,
        segments.customer_clusters,
        anomalies.transaction_anomaly_scores,
    ),
    "Streams": (
        load_streams.stream_fact_load,
        load_streams.stream_dim_card,
        fraud_streams.stream_fraud_alerts,
        fraud_streams.stream_daily_fraud,
        fraud_streams.stream_card_sessions,
        quality_streams.stream_quality_monitor,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
