"""Check that every query expressible in SQL matches DuckDB on column names, types and rows."""

import pytest

from ebbwatch.plans import (
    audits,
    audits_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    monthly,
    monthly_sql,
    preparation,
    preparation_sql,
    retention,
    retention_sql,
    steps,
    steps_sql,
    summaries,
    summaries_sql,
)
from tests.support import assert_matches_sql

QUERIES = [
    (features.training_features, features_sql.TRAINING_FEATURES_SQL),
    (features.scoring_features, features_sql.SCORING_FEATURES_SQL),
    (features.holdout_features, features_sql.HOLDOUT_FEATURES_SQL),
    (features.feature_snapshot_backfill, features_sql.FEATURE_SNAPSHOTS_SQL),
    (features.inactivity_label, features_sql.INACTIVITY_LABEL_SQL),
    (features.inactivity_label_history, features_sql.LABEL_HISTORY_SQL),
    (features.account_tenure, features_sql.ACCOUNT_TENURE_SQL),
    (features.customer_profiles, features_sql.CUSTOMER_PROFILES_SQL),
    (monthly.monthly_trading_ratio, monthly_sql.MONTHLY_TRADING_RATIO_SQL),
    (monthly.monthly_balances, monthly_sql.MONTHLY_BALANCES_SQL),
    (monthly.monthly_cash_ratios, monthly_sql.MONTHLY_CASH_RATIOS_SQL),
    (monthly.monthly_realized_pnl, monthly_sql.MONTHLY_REALIZED_PNL_SQL),
    (monthly.monthly_order_frequency, monthly_sql.MONTHLY_ORDER_FREQUENCY_SQL),
    (monthly.monthly_loans, monthly_sql.MONTHLY_LOANS_SQL),
    (monthly.union_loans, monthly_sql.UNION_LOANS_SQL),
    (monthly.account_month_panel, monthly_sql.ACCOUNT_MONTH_PANEL_SQL),
    (preparation.clean_features, preparation_sql.CLEAN_FEATURES_SQL),
    (preparation.category_codes, preparation_sql.CATEGORY_CODES_SQL),
    (preparation.scaler_statistics, preparation_sql.SCALER_STATISTICS_SQL),
    (preparation.prepare_training, preparation_sql.PREPARED_TRAINING_SQL),
    (preparation.prepare_scoring, preparation_sql.PREPARED_SCORING_SQL),
    (summaries.listed_account_summary, summaries_sql.LISTED_ACCOUNT_SUMMARY_SQL),
    (summaries.book_summary, summaries_sql.BOOK_SUMMARY_SQL),
    (summaries.summary_balances, summaries_sql.BALANCE_SUMMARY_SQL),
    (summaries.summary_trades, summaries_sql.TRADE_SUMMARY_SQL),
    (summaries.summary_margin, summaries_sql.MARGIN_SUMMARY_SQL),
    (ingestion.land_fact_tables, ingestion_sql.LANDING_INVENTORY_SQL),
    (ingestion.dated_query_extract, ingestion_sql.DAILY_BOOK_ACTIVITY_SQL),
    (ingestion.daily_snapshot_upsert, ingestion_sql.CURRENT_DAILY_ROWS_SQL),
    (ingestion.monthly_activity_refresh, ingestion_sql.MONTHLY_ACTIVITY_SQL),
    (ingestion.customer_validity_periods, ingestion_sql.CUSTOMER_PERIODS_SQL),
    (forecasts.forecast_review, forecasts_sql.FORECAST_REVIEW_SQL),
    (forecasts.forecast_flag_changes, forecasts_sql.FLAG_CHANGES_SQL),
    (forecasts.explained_call_list, forecasts_sql.EXPLAINED_CALLS_SQL),
    (audits.source_quality_report, audits_sql.SOURCE_QUALITY_SQL),
    (audits.validate_extracts, audits_sql.EXTRACT_REPORT_SQL),
    (audits.eligibility_rejects, audits_sql.ELIGIBILITY_REJECTS_SQL),
    (audits.late_trade_label_changes, audits_sql.LATE_TRADE_MONTHS_SQL),
    (audits.trade_turnover_reconciliation, audits_sql.TURNOVER_MISMATCHES_SQL),
    (audits.label_leakage_audit, audits_sql.LEAKAGE_AUDIT_SQL),
    (audits.feature_drift, audits_sql.FEATURE_DRIFT_SQL),
    (audits.feature_restatements, audits_sql.FEATURE_RESTATEMENTS_SQL),
    (retention.inactivity_by_segment, retention_sql.INACTIVITY_BY_SEGMENT_SQL),
    (retention.inactivity_by_loan_mix, retention_sql.INACTIVITY_BY_LOAN_MIX_SQL),
    (retention.inactive_assets_by_branch, retention_sql.ASSETS_BY_BRANCH_SQL),
    (retention.inactive_but_engaged, retention_sql.INACTIVE_BUT_ENGAGED_SQL),
    (retention.inactivity_after_losses, retention_sql.INACTIVITY_AFTER_LOSSES_SQL),
    (retention.monthly_activity_transitions, retention_sql.ACTIVITY_TRANSITIONS_SQL),
    (retention.opening_cohort_retention, retention_sql.COHORT_RETENTION_SQL),
    (retention.time_to_first_lapse, retention_sql.FIRST_RUN_SURVIVAL_SQL),
    (retention.inactivity_by_sub_account, retention_sql.INACTIVITY_BY_SUB_ACCOUNT_SQL),
    (retention.lapse_event_study, retention_sql.LAPSE_EVENT_STUDY_SQL),
    (retention.trading_spells, retention_sql.TRADING_SPELLS_SQL),
    (steps.daily_rows, steps_sql.DAILY_ROWS_SQL),
    (steps.exported_book_summary, summaries_sql.BOOK_SUMMARY_SQL),
    (steps.stored_training_accounts, features_sql.TRAINING_BASE_SQL),
    (steps.training_trades, steps_sql.TRAINING_TRADES_SQL),
    (steps.margin_loans_since, steps_sql.MARGIN_LOANS_SINCE_SQL),
    (steps.open_retail_accounts, steps_sql.OPEN_RETAIL_ACCOUNTS_SQL),
    (steps.accounts_of_known_age, steps_sql.ACCOUNTS_OF_KNOWN_AGE_SQL),
    (steps.model_inputs, steps_sql.MODEL_INPUTS_SQL),
    (steps.traders_with_tenure, steps_sql.TRADERS_WITH_TENURE_SQL),
    (steps.traders_with_profiles, steps_sql.TRADERS_WITH_PROFILES_SQL),
    (steps.wide_training_features, steps_sql.WIDE_TRAINING_FEATURES_SQL),
    (steps.listed_traders, steps_sql.LISTED_TRADERS_SQL),
    (steps.last_trades, steps_sql.LAST_TRADES_SQL),
    (steps.label_month_traders, steps_sql.LABEL_MONTH_TRADERS_SQL),
    (steps.monthly_logins, steps_sql.MONTHLY_LOGINS_SQL),
    (steps.monthly_orders, steps_sql.MONTHLY_ORDERS_SQL),
    (steps.wide_balances, steps_sql.WIDE_BALANCES_SQL),
    (steps.wide_order_frequency, steps_sql.WIDE_ORDER_FREQUENCY_SQL),
    (steps.distinct_profiles, steps_sql.DISTINCT_PROFILES_SQL),
    (steps.last_month_logins, steps_sql.LAST_MONTH_LOGINS_SQL),
    (steps.summary_preview, steps_sql.SUMMARY_PREVIEW_SQL),
    (steps.sub_accounts, steps_sql.SUB_ACCOUNTS_SQL),
    (steps.trades_by_calendar_month, steps_sql.TRADES_BY_CALENDAR_MONTH_SQL),
    (steps.accounts_by_recency, steps_sql.ACCOUNTS_BY_RECENCY_SQL),
    (steps.accounts_by_tenure, steps_sql.ACCOUNTS_BY_TENURE_SQL),
    (steps.orders_by_year_month, steps_sql.ORDERS_BY_YEAR_MONTH_SQL),
    (steps.last_sessions, steps_sql.LAST_SESSIONS_SQL),
    (steps.session_calendar_check, steps_sql.SESSION_CALENDAR_CHECK_SQL),
    (steps.windows_by_load_date, steps_sql.WINDOWS_BY_LOAD_DATE_SQL),
    (steps.balances_as_doubles, steps_sql.BALANCES_AS_DOUBLES_SQL),
    (steps.mean_result_per_sale, steps_sql.MEAN_RESULT_PER_SALE_SQL),
    (steps.customers_with_defaults, steps_sql.CUSTOMERS_WITH_DEFAULTS_SQL),
    (steps.coded_categories, steps_sql.CODED_CATEGORIES_SQL),
    (steps.coded_genders, steps_sql.CODED_GENDERS_SQL),
    (steps.cleaned_channels, steps_sql.CLEANED_CHANNELS_SQL),
    (steps.imputed_customers, steps_sql.IMPUTED_CUSTOMERS_SQL),
    (steps.imputed_balances, steps_sql.IMPUTED_BALANCES_SQL),
    (steps.last_trade_parts, steps_sql.LAST_TRADE_PARTS_SQL),
    (steps.banded_ages, steps_sql.BANDED_AGES_SQL),
    (steps.encoded_attributes, steps_sql.ENCODED_ATTRIBUTES_SQL),
    (steps.training_vector_entries, preparation_sql.TRAINING_VECTOR_ENTRIES_SQL),
    (steps.standardized_balances, steps_sql.STANDARDIZED_BALANCES_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
