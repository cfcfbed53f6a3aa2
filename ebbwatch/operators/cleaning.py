"""Clean the feature table into human-readable model inputs. All rules are applied row by row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnan, lit
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from ebbwatch.columns import (
    ACCOUNT,
    LABEL,
    LAST_TRADE,
    MONTHLY_COLUMNS,
    MONTHLY_MEASURES,
    PROFILE_COLUMNS,
    TENURE,
    quoted,
)
from ebbwatch.functions.recode import (
    MISSING,
    age_band,
    extract_date_parts,
    map_values,
    replace_unknown,
)
from ebbwatch.validation import require_columns

# Eligibility criteria: the retail category code and the plausible age range (inclusive).
MODELLED_CATEGORY = 1
MODELLED_AGE_RANGE = (16, 99)

# Gender encoding used by the model; any other value is treated as missing.
GENDER_CODES = {"F": 0, "M": 1}


def is_open() -> Column:
    """Return whether the account is known to have been opened by the end of the window."""
    return (col(TENURE) >= 0) & ~isnan(TENURE)


def has_modelled_category() -> Column:
    """Return whether the customer is in the category that the model covers."""
    return col("customer_category") == MODELLED_CATEGORY


def has_modelled_age() -> Column:
    """Return whether the customer's age is known and plausible."""
    return col("age").between(*MODELLED_AGE_RANGE)


def is_eligible() -> Column:
    """Return whether a feature row is eligible for training and scoring."""
    return is_open() & has_modelled_category() & has_modelled_age()


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""

    def to_select_expr(field: StructField) -> str:
        name = quoted(field.name)
        return (
            f"double({name}) AS {name}"
            if isinstance(field.dataType, DecimalType)
            else name
        )

    return df.selectExpr(*map(to_select_expr, df.schema))


def impute(features: DataFrame) -> DataFrame:
    """Replace null, NaN and ``unknown`` with -999 in customer attributes and 0 elsewhere.

    Account, label and dates are unchanged. Decimals and monthly measures are cast to double.
    """
    df = cast_decimals_to_double(features)
    return df.select(*map(_impute_column, df.schema))


def clean(features: DataFrame) -> DataFrame:
    """Filter to eligible rows, encode gender, split the last trade date, bucket age and impute.

    Only ``open_time`` and ``customer_category`` are required; rules for absent columns are skipped.
    """
    require_columns(features, (TENURE, "customer_category"), "the feature table")
    available_columns = set(features.columns)
    eligibility_filter = (
        is_eligible()
        if "age" in available_columns
        else is_open() & has_modelled_category()
    )
    derived_columns = {}
    if "gender" in available_columns:
        derived_columns["gender"] = map_values("gender", GENDER_CODES)
    if LAST_TRADE in available_columns:
        derived_columns |= extract_date_parts(LAST_TRADE, prefix="last_trading")
    if "age" in available_columns:
        derived_columns["age_group"] = coalesce(age_band("age"), lit(MISSING))
    return impute(
        features.filter(eligibility_filter)
        .withColumns(derived_columns)
        .drop(LAST_TRADE)
    )


def get_input_columns(cleaned_df: DataFrame) -> list[str]:
    """Return the model input columns: all except account and label, in schema order."""
    return [name for name in cleaned_df.columns if name not in (ACCOUNT, LABEL)]


def _impute_column(field: StructField) -> Column:
    name = quoted(field.name)
    data_type = field.dataType
    fill_value = MISSING if field.name in PROFILE_COLUMNS else 0
    if field.name in (ACCOUNT, LABEL, LAST_TRADE):
        return col(name)
    if isinstance(data_type, StringType):
        return replace_unknown(name, fill_value).alias(field.name)
    if isinstance(data_type, (DoubleType, FloatType)):
        return expr(f"coalesce(nanvl({name}, {fill_value}D), {fill_value}D) AS {name}")
    if field.name in (*MONTHLY_COLUMNS, *MONTHLY_MEASURES):
        return expr(f"coalesce(double({name}), {fill_value}D) AS {name}")
    if isinstance(data_type, NumericType):
        return expr(f"coalesce({name}, {fill_value}) AS {name}")
    return col(name)
