"""Warehouse table definitions and their declared schemas.

No table has a unique key, and every column except ``load_date`` is nullable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, MONTHLY_MEASURES, MONTH_SUFFIXES
from ebbwatch.functions.accounts import master_account
from ebbwatch.validation import require_columns

_TEXT = StringType()
_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_MONEY = DecimalType(18, 2)
_MONEY_TOTAL = DecimalType(28, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema."""

    name: str
    schema: StructType

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast ``df`` to the declared schema, truncating timestamps to dates."""
        df = df.toDF(*[column.lower() for column in df.columns])
        require_columns(df, self.schema.names, self.name)
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )


@dataclass(frozen=True)
class FactTable(Table):
    """A table of dated rows, keyed by master account or by sub-account code."""

    account_column: str
    date_column: str

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the ``master_account`` and ``business_date`` key columns used by all operators."""
        if self.account_column != ACCOUNT:
            df = df.withColumn(ACCOUNT, master_account(self.account_column))
        return df.withColumn(BUSINESS_DATE, col(self.date_column))


TRADES = FactTable(
    "trades",
    _build_schema(account_code=_TEXT, trading_date=_DATE, load_date=_DATE),
    account_column="account_code",
    date_column="trading_date",
)
ACCOUNT_DAILY = FactTable(
    "account_daily",
    _build_schema(
        master_account=_TEXT,
        report_date=_DATE,
        open_date=_DATE,
        first_trading_date=_DATE,
        nav=_MONEY,
        margin_total=_MONEY,
        loan_total=_MONEY,
        total_trading_amount=_MONEY,
        total_cash_in=_MONEY,
        total_cash_out=_MONEY,
        is_login=_INT,
        load_date=_DATE,
    ),
    account_column=ACCOUNT,
    date_column="report_date",
)
REALIZED_PNL = FactTable(
    "realized_pnl",
    _build_schema(
        account_code=_TEXT,
        trading_date=_DATE,
        profit_loss_value=_MONEY,
        load_date=_DATE,
    ),
    account_column="account_code",
    date_column="trading_date",
)
ORDER_HISTORY = FactTable(
    "order_history",
    _build_schema(
        c_account_code=_TEXT, c_order_date=_DATE, c_order_no=_TEXT, load_date=_DATE
    ),
    account_column="c_account_code",
    date_column="c_order_date",
)
MARGIN_LOANS = FactTable(
    "margin_loans",
    _build_schema(
        master_account=_TEXT,
        loan_code=_TEXT,
        report_date=_DATE,
        rate_type=_TEXT,
        load_date=_DATE,
    ),
    account_column=ACCOUNT,
    date_column="report_date",
)
LINKED_LOANS = FactTable(
    "linked_loans",
    _build_schema(
        master_account=_TEXT, loan_code=_TEXT, report_date=_DATE, load_date=_DATE
    ),
    account_column=ACCOUNT,
    date_column="report_date",
)
ADVANCE_LOANS = FactTable(
    "advance_loans",
    LINKED_LOANS.schema,
    account_column=ACCOUNT,
    date_column="report_date",
)
CUSTOMER_DIM = Table(
    "customer_dim",
    _build_schema(
        master_account=_TEXT,
        age=_INT,
        gender=_TEXT,
        branch_code=_TEXT,
        channel=_TEXT,
        customer_category=_TEXT,
    ),
)
CUSTOMER_HISTORY = Table(
    "customer_history",
    _build_schema(
        master_account=_TEXT,
        valid_from=_DATE,
        **{field.name: field.dataType for field in CUSTOMER_DIM.schema[1:]},
        load_date=_DATE,
    ),
)
FORECAST_SCORES = Table(
    "forecast_scores",
    _build_schema(
        master_account=_TEXT,
        forecast_month=_DATE,
        probability=_DOUBLE,
        contributions=ArrayType(_build_schema(feature=_TEXT, contribution=_DOUBLE)),
        load_date=_DATE,
    ),
)
ACCOUNT_LIST = Table("account_list", _build_schema(master_account=_TEXT))

LOAN_TABLES = {"margin": MARGIN_LOANS, "linked": LINKED_LOANS, "advance": ADVANCE_LOANS}
FACT_TABLES = (
    TRADES,
    ACCOUNT_DAILY,
    REALIZED_PNL,
    ORDER_HISTORY,
    *LOAN_TABLES.values(),
)
SOURCE_TABLES = (*FACT_TABLES, CUSTOMER_DIM)

_MEASURE_TYPES = {
    "trading_days": _DOUBLE,
    "total_trading_amount": _MONEY_TOTAL,
    "avg_nav": _MONEY,
    "login_count": _LONG,
    "cash_flow": _DOUBLE,
    "cash_in": _MONEY_TOTAL,
    "cash_out": _MONEY_TOTAL,
    "avg_loan_total": _MONEY,
    "avg_profit_loss_value": _MONEY,
    "order_frequency": _DOUBLE,
    "loan_quantity": _LONG,
}
FEATURES = Table(
    "features",
    _build_schema(
        master_account=_TEXT,
        last_trading_date=_DATE,
        last_trading_time=_INT,
        open_time=_DOUBLE,
        is_inactive=_INT,
        age=_INT,
        gender=_TEXT,
        branch_code=_TEXT,
        channel=_TEXT,
        customer_category=_INT,
        **{
            f"{name}_{n}": _MEASURE_TYPES[name]
            for name in MONTHLY_MEASURES
            for n in MONTH_SUFFIXES
        },
    ),
)
