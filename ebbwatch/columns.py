"""Shared column names and the column layout of the feature table."""

ACCOUNT = "master_account"
BUSINESS_DATE = "business_date"
LOAD_DATE = "load_date"
MONTH = "month"
MONTH_START = "month_start"

LABEL = "is_inactive"
LAST_TRADE = "last_trading_date"
RECENCY = "last_trading_time"
TENURE = "open_time"

FEATURE_VECTOR = "features"
FOLD = "fold"
PROBABILITY = "probability"
PREDICTION = "prediction"

# Measures with one feature column per month, in column order.
MONTHLY_MEASURES = (
    "trading_days",
    "total_trading_amount",
    "avg_nav",
    "login_count",
    "cash_flow",
    "cash_in",
    "cash_out",
    "avg_loan_total",
    "avg_profit_loss_value",
    "order_frequency",
    "loan_quantity",
)
MONTH_SUFFIXES = tuple(range(1, 13))

PROFILE_COLUMNS = ("age", "gender", "branch_code", "channel", "customer_category")
BASE_COLUMNS = (ACCOUNT, LAST_TRADE, RECENCY, TENURE, LABEL, *PROFILE_COLUMNS)
MONTHLY_COLUMNS = tuple(
    f"{name}_{suffix}" for name in MONTHLY_MEASURES for suffix in MONTH_SUFFIXES
)
FEATURE_COLUMNS = (*BASE_COLUMNS, *MONTHLY_COLUMNS)
NUMERIC_FEATURES = (RECENCY, TENURE, "age", *MONTHLY_COLUMNS)


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
