"""Individual steps of the monthly job, run on full tables to trace a value back to its source."""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, month, posexplode

from ebbwatch.columns import (
    ACCOUNT,
    BUSINESS_DATE,
    LABEL,
    LAST_TRADE,
    LOAD_DATE,
    MONTH,
    MONTH_START,
    RECENCY,
    TENURE,
    FEATURE_VECTOR,
)
from ebbwatch.functions import accounts, dates, recode
from ebbwatch.functions.money import mean_amount
from ebbwatch.ml.encoding import CategoryEncoder
from ebbwatch.ml.preparation import Preprocessor
from ebbwatch.ml.scaling import FeatureScaler
from ebbwatch.operators import activity, cleaning, monthly, profiles, summary
from ebbwatch.operators.features import (
    FeatureSpec,
    build_base_table,
    build_feature_table,
    build_feature_tables,
)
from ebbwatch.operators.reshape import pivot_months
from ebbwatch.periods import RunDates
from ebbwatch.plans.defaults import AS_OF, SUMMARY_SINCE
from ebbwatch.plans.monthly import (
    monthly_balances,
    monthly_order_frequency,
    read_training_facts,
)
from ebbwatch.plans.summaries import book_summary, summary_balances
from ebbwatch.runtime import materialize, new_scratch_path
from ebbwatch.sources.csv_files import read_csv, write_csv
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import (
    ACCOUNT_DAILY,
    ACCOUNT_LIST,
    CUSTOMER_DIM,
    MARGIN_LOANS,
    ORDER_HISTORY,
    REALIZED_PNL,
    TRADES,
)
from ebbwatch.sources.warehouse import Source, open_warehouse
from ebbwatch.validation import require_non_empty

# Reading and writing


def daily_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the daily account table against its declared schema and return all rows."""
    warehouse = open_warehouse(spark, source)
    warehouse.verify([ACCOUNT_DAILY])
    return warehouse.read(ACCOUNT_DAILY)


def training_trades(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Read the trades in the training window."""
    return read_training_facts(spark, source, TRADES, as_of).select(
        *TRADES.schema.names
    )


def margin_loans_since(
    spark: SparkSession, source: Source, since: date = SUMMARY_SINCE
) -> DataFrame:
    """Read the daily margin loan records used by the summaries."""
    return (
        open_warehouse(spark, source)
        .facts_since(MARGIN_LOANS, since)
        .drop(BUSINESS_DATE)
    )


def exported_book_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Write the summary of all accounts to CSV and read it back."""
    df = book_summary(spark, source)
    return read_csv(
        spark, write_csv(df, new_scratch_path(spark, "export"), "book"), df.schema
    )


def stored_training_accounts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Save the training table's base columns to a table store and read them back."""
    store = TableStore(spark, new_scratch_path(spark, "features"))
    return store.save("training_accounts", _build_training_base(spark, source, as_of))


def summary_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five accounts in the book summary."""
    return summary.preview(book_summary(spark, source))


# Keys and calendar


def sub_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Map each sub-account code that traded to its master account."""
    trades = open_warehouse(spark, source).facts(TRADES)
    return trades.select("account_code", ACCOUNT).distinct()


def trades_by_calendar_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count trades per calendar month across all years."""
    trades = open_warehouse(spark, source).facts(TRADES)
    return trades.groupBy(dates.calendar_month()).agg(count("*").alias("trade_rows"))


def orders_by_year_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count order events per ``yyyyMM`` month."""
    orders = open_warehouse(spark, source).facts(ORDER_HISTORY)
    by_month = orders.groupBy(dates.year_month().alias("year_month"))
    return by_month.agg(count("*").alias("order_events"))


def last_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last calendar day and the last trading day of each month."""
    trades = open_warehouse(spark, source).facts(TRADES)
    by_month = trades.groupBy(last_day(BUSINESS_DATE).alias("month_end"))
    return by_month.agg(F.max(BUSINESS_DATE).alias("last_session"))


def session_calendar_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's observed trading days with the session count the features assume."""
    trades = open_warehouse(spark, source).facts(TRADES)
    day_counts = trades.groupBy(dates.month_start()).agg(
        activity.count_distinct_days().alias("observed")
    )
    return day_counts.withColumn("assumed", dates.sessions_in_month(month(MONTH_START)))


def windows_by_load_date(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the run windows for each distinct load date in the trades table."""
    load_dates = open_warehouse(spark, source).read(TRADES).select(LOAD_DATE).distinct()
    return load_dates.withColumns(dates.run_windows(LOAD_DATE))


# Population


def last_trades(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return the training population with each account's last trade date in the window."""
    return activity.get_last_trade_dates(
        read_training_facts(spark, source, TRADES, as_of)
    )


def label_month_traders(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the accounts that traded in the label month."""
    trades = open_warehouse(spark, source).facts(TRADES, RunDates(as_of).label_month)
    return activity.get_active_accounts(trades)


def listed_traders(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Filter the training population to accounts on the account list."""
    listed_accounts = open_warehouse(spark, source).read(ACCOUNT_LIST).distinct()
    return last_trades(spark, source, as_of).join(listed_accounts, ACCOUNT)


def accounts_by_recency(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count accounts by days between their last trade and the end of the training window."""
    recency = dates.recency_days(LAST_TRADE, RunDates(as_of).training.end).alias(
        RECENCY
    )
    return (
        last_trades(spark, source, as_of)
        .groupBy(recency)
        .agg(count("*").alias("accounts"))
    )


def accounts_by_tenure(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count accounts by tenure."""
    daily = open_warehouse(spark, source).read(ACCOUNT_DAILY)
    tenures = profiles.compute_tenure(daily, RunDates(as_of).training.end)
    return tenures.groupBy(TENURE).agg(count("*").alias("accounts"))


def traders_with_tenure(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Add account tenure to the training population."""
    daily = open_warehouse(spark, source).read(ACCOUNT_DAILY)
    end_date = RunDates(as_of).training.end
    return profiles.with_tenure(last_trades(spark, source, as_of), daily, end_date)


def traders_with_profiles(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Join the training population to customer profiles, with one row per distinct profile."""
    return profiles.with_profiles(
        last_trades(spark, source, as_of), _read_customers(spark, source)
    )


def open_retail_accounts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the training rows that pass the tenure and category eligibility rules."""
    base_df = _build_training_base(spark, source, as_of)
    return base_df.filter(cleaning.is_open() & cleaning.has_modelled_category())


def accounts_of_known_age(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the training rows that pass the age eligibility rule."""
    return _build_training_base(spark, source, as_of).filter(
        cleaning.has_modelled_age()
    )


# Monthly measures


def monthly_logins(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count daily rows with a login per account and calendar month."""
    return monthly_balances(spark, source, as_of).select(ACCOUNT, MONTH, "login_count")


def last_month_logins(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each customer logged in last month."""
    return summary_balances(spark, source, as_of=as_of).select(ACCOUNT, "is_login")


def monthly_orders(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct orders per account and calendar month."""
    orders = read_training_facts(spark, source, ORDER_HISTORY, as_of)
    return monthly.count_orders(orders, dates.calendar_month())


def mean_result_per_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's mean realized P&L per sale over all history, rounded to the cent."""
    realized_pnl = open_warehouse(spark, source).facts(REALIZED_PNL)
    return realized_pnl.groupBy(ACCOUNT).agg(
        mean_amount("profit_loss_value").alias("mean_result")
    )


def wide_balances(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Pivot the monthly balances to one column per measure and calendar month."""
    return pivot_months([monthly_balances(spark, source, as_of)])


def wide_order_frequency(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Pivot orders per trading session to one column per calendar month."""
    return pivot_months(
        [monthly_order_frequency(spark, source, as_of).drop("order_quantity")]
    )


def wide_training_features(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build the 142-column training feature table passed to the model."""
    return build_feature_table(
        open_warehouse(spark, source), FeatureSpec.training(as_of)
    )


# Customer attributes


def distinct_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer rows with exact duplicates removed."""
    return profiles.deduplicate_profiles(_read_customers(spark, source))


def customers_with_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the feature table's default values to the customer rows."""
    return profiles.fill_profile_defaults(_read_customers(spark, source))


def imputed_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing customer attributes with the model's sentinel value."""
    return cleaning.impute(_read_customers(spark, source))


def coded_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer category with its code and row count."""
    counts = _count_by_attribute(spark, source, "customer_category")
    return counts.withColumn("code", accounts.category_code("customer_category"))


def coded_genders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw gender value with its code and row count."""
    counts = _count_by_attribute(spark, source, "gender")
    return counts.withColumn("code", recode.map_values("gender", cleaning.GENDER_CODES))


def cleaned_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel with its row count and the cleaned value passed to the encoder."""
    counts = _count_by_attribute(spark, source, "channel")
    return counts.withColumn("cleaned", recode.replace_unknown("channel"))


def banded_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each age with its age band and row count."""
    return _count_by_attribute(spark, source, "age").withColumn(
        "age_group", recode.age_band("age")
    )


# Model inputs


def balances_as_doubles(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Cast the monthly balances from decimal to double, preserving nulls."""
    return cleaning.cast_decimals_to_double(monthly_balances(spark, source, as_of))


def imputed_balances(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Cast the monthly balances to double and fill nulls with 0."""
    return cleaning.impute(monthly_balances(spark, source, as_of))


def standardized_balances(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Standardize the imputed monthly balances to z-scores."""
    df = require_non_empty(
        materialize(imputed_balances(spark, source, as_of)), "the balance table"
    )
    return FeatureScaler.fit(df, monthly.BALANCE_MEASURES).standardize(df)


def last_trade_parts(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Extract the year, month and day of each account's last trade."""
    date_parts = recode.extract_date_parts(LAST_TRADE, prefix="last_trading")
    return last_trades(spark, source, as_of).withColumns(date_parts).drop(LAST_TRADE)


def model_inputs(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each eligible row's role, key and 143 cleaned features; label training rows only."""
    specs = [FeatureSpec.training(as_of), FeatureSpec.scoring(as_of)]
    training, scoring = map(
        cleaning.clean, build_feature_tables(open_warehouse(spark, source), specs)
    )
    input_cols = cleaning.get_input_columns(training)
    labelled = training.select(
        lit("training").alias("role"), ACCOUNT, LABEL, *input_cols
    )
    unlabelled = scoring.select(lit("scoring").alias("role"), ACCOUNT, *input_cols)
    return labelled.unionByName(unlabelled, allowMissingColumns=True)


def encoded_attributes(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Encode the branch and channel of each eligible training row."""
    categorical_cols = ["branch_code", "channel"]
    df = cleaning.clean(_build_training_base(spark, source, as_of))
    df = require_non_empty(
        materialize(df.select(ACCOUNT, *categorical_cols)),
        "the eligible training table",
    )
    return CategoryEncoder.fit(df, categorical_cols).encode(df)


def training_vector_entries(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Explode each training row's feature vector into one row per feature index."""
    (training,) = build_feature_tables(
        open_warehouse(spark, source), [FeatureSpec.training(as_of)]
    )
    entries = posexplode(vector_to_array(col(FEATURE_VECTOR))).alias(
        "feature_index", "value"
    )
    return Preprocessor.fit(training).vectors(training).select(ACCOUNT, entries)


def _read_customers(spark: SparkSession, source: Source) -> DataFrame:
    return open_warehouse(spark, source).read(CUSTOMER_DIM)


def _count_by_attribute(
    spark: SparkSession, source: Source, attribute: str
) -> DataFrame:
    return (
        _read_customers(spark, source)
        .groupBy(attribute)
        .agg(count("*").alias("customer_rows"))
    )


def _build_training_base(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    return build_base_table(open_warehouse(spark, source), FeatureSpec.training(as_of))
