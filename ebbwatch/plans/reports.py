"""Registry of the predefined queries that the CLI exposes as reports."""

from ebbwatch.plans import (
    audits,
    estimates,
    features,
    forecasts,
    models,
    monthly,
    retention,
    summaries,
)

_QUERIES = (
    audits.source_quality_report,
    audits.validate_extracts,
    audits.eligibility_rejects,
    audits.late_trade_label_changes,
    audits.trade_turnover_reconciliation,
    audits.label_leakage_audit,
    audits.feature_drift,
    audits.feature_restatements,
    retention.inactivity_by_segment,
    retention.inactivity_by_loan_mix,
    retention.inactivity_by_sub_account,
    retention.inactive_assets_by_branch,
    retention.inactive_but_engaged,
    retention.inactivity_after_losses,
    retention.monthly_activity_transitions,
    retention.opening_cohort_retention,
    retention.time_to_first_lapse,
    retention.lapse_event_study,
    retention.trading_spells,
    retention.trading_pattern_clusters,
    retention.adaptive_boosting_scorecard,
    models.base_learner_comparison,
    models.boosting_grid_search,
    models.rolling_backtest,
    models.feature_importance,
    forecasts.forecast_review,
    forecasts.forecast_calibration,
    forecasts.forecast_flag_changes,
    forecasts.explained_call_list,
    features.inactivity_label_history,
    monthly.account_month_panel,
    summaries.book_summary,
    estimates.approx_active_accounts,
    estimates.approx_monthly_orders,
    estimates.approx_nav_quantiles,
    estimates.approx_feature_quantiles,
    estimates.approx_heavy_accounts,
)

REPORTS = {query.__name__: query for query in _QUERIES}
