"""Monthly order counts and balances that stay exact as duplicate and late rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ebbwatch.columns import ACCOUNT, MONTH_START
from ebbwatch.functions.dates import month_start
from ebbwatch.operators import monthly
from ebbwatch.streaming.base import UpsertStream, is_valid_fact


class MonthlyOrderStream(UpsertStream):
    """Counts distinct orders per account and month.

    Deduplication has its own state, whose key includes the order number, so the orders of a
    skewed account are spread across all partitions.
    """

    schema = "master_account string, month_start date, order_quantity bigint"
    keys = (ACCOUNT, MONTH_START)

    def __init__(self, orders: DataFrame, folder: str) -> None:
        counts_df = (
            orders.filter(is_valid_fact() & col("c_order_no").isNotNull())
            .select(ACCOUNT, month_start(), "c_order_no")
            .dropDuplicates()
            .groupBy(*self.keys)
            .agg(count("*").alias("order_quantity"))
        )
        super().__init__(counts_df, folder)


class MonthlyBalanceStream(UpsertStream):
    """Computes monthly balance features with the same aggregation as the batch jobs."""

    schema = (
        "master_account string, month_start date, total_trading_amount decimal(28,2),"
        " avg_nav decimal(18,2), avg_loan_total decimal(18,2), login_count bigint,"
        " cash_in decimal(28,2), cash_out decimal(28,2)"
    )
    keys = (ACCOUNT, MONTH_START)

    def __init__(self, daily: DataFrame, folder: str) -> None:
        balances_df = monthly.aggregate_balances(
            daily.filter(is_valid_fact()), month_start()
        )
        super().__init__(
            balances_df.select(*self.keys, *monthly.BALANCE_MEASURES), folder
        )
