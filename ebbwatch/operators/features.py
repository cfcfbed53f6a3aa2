"""The account feature table: ten base columns and eleven measures for each of twelve months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct

from ebbwatch.columns import (
    ACCOUNT,
    BASE_COLUMNS,
    BUSINESS_DATE,
    LABEL,
    LAST_TRADE,
    MONTH,
    MONTHLY_MEASURES,
    PROFILE_COLUMNS,
    RECENCY,
    MONTH_SUFFIXES,
    TENURE,
)
from ebbwatch.functions.dates import (
    SCORING_TRADE_SESSIONS,
    TRADING_SESSIONS_PER_MONTH,
    per_session_sql,
    recency_days,
)
from ebbwatch.operators import monthly
from ebbwatch.operators.activity import TradingCalendar, inactivity_flag
from ebbwatch.operators.profiles import tenure_or_null, with_open_date, with_profiles
from ebbwatch.operators.reshape import MonthlyMaps
from ebbwatch.operators.validity import get_profiles_as_of
from ebbwatch.periods import Period, RunDates, shift_month
from ebbwatch.runtime import materialize_as_parquet
from ebbwatch.sources.tables import (
    ACCOUNT_DAILY,
    CUSTOMER_DIM,
    CUSTOMER_HISTORY,
    FACT_TABLES,
    ORDER_HISTORY,
    REALIZED_PNL,
    TRADES,
)
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.validation import require_non_empty

# The months aggregated under one column suffix: one month, or the same month of several years.
Slot = tuple[Period, ...]


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for building a feature table.

    Attributes:
        name: identifier used in messages and stored tables.
        window: the feature window, in whole months. Only accounts that traded in it are included.
        label_period: accounts with no trades in it are inactive. ``None`` leaves the label null.
        newest_first: whether suffix 1 is the window's last month instead of January.
        trade_sessions: sessions per calendar month, used to normalize ``trading_days``.
        order_sessions: sessions per calendar month, used to normalize ``order_frequency``.
    """

    name: str
    window: Period
    label_period: Period | None
    newest_first: bool = False
    trade_sessions: Sequence[int] = TRADING_SESSIONS_PER_MONTH
    order_sessions: Sequence[int] = TRADING_SESSIONS_PER_MONTH

    def __post_init__(self) -> None:
        if len(self.window.months()) < len(MONTH_SUFFIXES):
            raise ValueError("a feature window needs at least twelve months")
        if not all(
            period.is_whole_months
            for period in (self.window, self.label_period)
            if period
        ):
            raise ValueError(
                "the feature window and the label period must be whole months"
            )

    @classmethod
    def training(cls, as_of: date) -> FeatureSpec:
        """Return a 13-month spec that includes the label month, so recency leaks the label."""
        run_dates = RunDates(as_of)
        return cls("training", run_dates.training, run_dates.label_month)

    @classmethod
    def scoring(cls, as_of: date) -> FeatureSpec:
        """The counterpart of :meth:`training`: the last twelve months, all accounts active."""
        window = RunDates(as_of).scoring
        return cls("scoring", window, window, trade_sessions=SCORING_TRADE_SESSIONS)

    @classmethod
    def holdout_train(cls, as_of: date) -> FeatureSpec:
        """Return a 12-month spec that ends before the label month, avoiding label leakage."""
        run_dates = RunDates(as_of)
        return cls("train", run_dates.holdout, run_dates.label_month, newest_first=True)

    @classmethod
    def holdout_score(cls, as_of: date) -> FeatureSpec:
        """Return the scoring spec for :meth:`holdout_train`: one month later and unlabelled."""
        return cls("score", RunDates(as_of).scoring, None, newest_first=True)

    @classmethod
    def holdout_test(cls, as_of: date) -> FeatureSpec:
        """Return a labelled :meth:`holdout_score` spec, for use after the forecast month ends."""
        run_dates = RunDates(as_of)
        return cls(
            "test", run_dates.scoring, run_dates.forecast_month, newest_first=True
        )

    @property
    def trade_period(self) -> Period:
        """The period of trades needed to compute both the features and the label."""
        return self.window.spanning(self.label_period or self.window)

    def slots(self) -> list[Slot]:
        """Return the months for each column suffix, from 1 to 12."""
        month_numbers = MONTH_SUFFIXES
        if self.newest_first:
            month_numbers = [
                shift_month(self.window.end, 1 - suffix).month
                for suffix in MONTH_SUFFIXES
            ]
        months = self.window.months()
        return [
            tuple(month for month in months if month.start.month == n)
            for n in month_numbers
        ]


def build_feature_table(warehouse: Warehouse, spec: FeatureSpec) -> DataFrame:
    """Build all 142 columns, with one row per trading account and distinct customer profile."""
    history = _AccountHistory(warehouse, [spec])
    return history.table(
        with_profiles(history.rows, warehouse.read(CUSTOMER_DIM)), spec
    )


def build_feature_tables(
    warehouse: Warehouse, specs: Sequence[FeatureSpec], monthly_columns: bool = True
) -> list[DataFrame]:
    """Build several feature tables in one pass over the fact tables. Raise if any is empty.

    Overlapping windows share their monthly aggregates. These are materialized once in the shared
    directory, and each table is a simple projection of them.
    """
    history = _AccountHistory(warehouse, specs, monthly_columns)
    history_df = materialize_as_parquet(
        with_profiles(history.rows, warehouse.read(CUSTOMER_DIM)), "account-history"
    )
    return [history.checked_table(history_df, spec) for spec in specs]


def build_point_in_time_feature_tables(
    warehouse: Warehouse, specs: Sequence[FeatureSpec]
) -> list[DataFrame]:
    """Like :func:`build_feature_tables`, but with customer attributes as of each window's end.

    An account has one profile per day, so the profiles for all windows can be joined to its
    single row. The wide rows are then materialized once and not shuffled again.
    """
    history = _AccountHistory(warehouse, specs)
    customer_history_df = warehouse.read(CUSTOMER_HISTORY)
    specs_by_column = {f"profile_{index}": spec for index, spec in enumerate(specs)}
    df = history.rows
    for column, spec in specs_by_column.items():
        df = with_profiles(df, get_profiles_as_of(customer_history_df, spec.window.end))
        df = df.withColumn(column, struct(*PROFILE_COLUMNS)).drop(*PROFILE_COLUMNS)
    df = materialize_as_parquet(df, "account-history")
    return [
        history.checked_table(df.select("*", f"{column}.*"), spec)
        for column, spec in specs_by_column.items()
    ]


def build_training_tables(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Build both training tables: ``overlap`` includes the label month, ``holdout`` does not."""
    specs = {
        "overlap": FeatureSpec.training(as_of),
        "holdout": FeatureSpec.holdout_train(as_of),
    }
    return dict(
        zip(specs, build_feature_tables(warehouse, list(specs.values())), strict=True)
    )


def build_base_table(warehouse: Warehouse, spec: FeatureSpec) -> DataFrame:
    """Build the rows of :func:`build_feature_table` without computing the monthly columns."""
    history = _AccountHistory(warehouse, [spec], monthly_columns=False)
    return history.table(
        with_profiles(history.rows, warehouse.read(CUSTOMER_DIM)), spec
    )


class _AccountHistory:
    """The fact table aggregates needed by a set of feature specs, with one row per account.

    Each source is aggregated to one row per account before any join. The joins are therefore
    one-to-one and share the same partitioning, regardless of account skew in the raw data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        specs: Sequence[FeatureSpec],
        monthly_columns: bool = True,
    ) -> None:
        window = reduce(Period.spanning, [spec.window for spec in specs])
        trade_period = reduce(Period.spanning, [spec.trade_period for spec in specs])
        self.calendar = TradingCalendar(
            warehouse.facts(TRADES, trade_period), trade_period
        )
        self.slots = list(
            dict.fromkeys(slot for spec in specs for slot in spec.slots())
        )
        self.maps = self._monthly_maps(warehouse, window) if monthly_columns else None

        self.rows = with_open_date(self.calendar.rows, warehouse.read(ACCOUNT_DAILY))
        if self.maps:
            self.rows = self.rows.join(self.maps.rows, ACCOUNT, "left")

    def checked_table(self, df: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Apply :meth:`table` to materialized rows. Raise if the result would be empty."""
        require_non_empty(
            df.filter(self.calendar.traded(spec.window)), f"the {spec.name} extract"
        )
        return self.table(df, spec)

    def table(self, df: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Project :attr:`rows`, already joined to customer profiles, to one feature table."""
        last_trade = self.calendar.last_trade(spec.window)
        label = lit(None).cast("int")
        if spec.label_period:
            label = inactivity_flag(self.calendar.traded(spec.label_period))
        derived_columns = {
            LAST_TRADE: last_trade,
            RECENCY: recency_days(last_trade, spec.window.end),
            TENURE: tenure_or_null(spec.window.end),
            LABEL: label,
        }
        accounts_df = df.filter(self.calendar.traded(spec.window)).withColumns(
            derived_columns
        )
        return accounts_df.selectExpr(*BASE_COLUMNS, *self._monthly_cells(spec))

    def _monthly_maps(self, warehouse: Warehouse, window: Period) -> MonthlyMaps:
        """Aggregate balances, realized P&L, orders and loans per slot.

        A row counts toward every slot that contains its month.
        """
        warehouse.verify(FACT_TABLES)
        slot_index = self._each_slot(window)
        group_key = col(MONTH)
        daily_df, pnl_df, orders_df = (
            warehouse.facts(table, window).withColumn(MONTH, slot_index)
            for table in (ACCOUNT_DAILY, REALIZED_PNL, ORDER_HISTORY)
        )
        loans_df = warehouse.loans(window).withColumn(MONTH, slot_index)
        return MonthlyMaps(
            [
                monthly.aggregate_balances(daily_df, group_key).drop(
                    "net_cash", "cash_slow"
                ),
                monthly.realized_pnl(pnl_df, group_key),
                monthly.count_orders(orders_df, group_key),
                monthly.count_loans(loans_df, group_key).drop("loan_rows"),
            ]
        )

    def _each_slot(self, window: Period) -> Column:
        """Map a fact row to its slot indices. Skip the explode if every month has exactly one."""
        slots_by_month_end = {
            month.end: [str(i) for i, slot in enumerate(self.slots) if month in slot]
            for month in window.months()
        }
        one_slot_per_month = all(
            len(indices) == 1 for indices in slots_by_month_end.values()
        )
        when_clauses = []
        for month_end, indices in slots_by_month_end.items():
            value = indices[0] if one_slot_per_month else f"array({', '.join(indices)})"
            when_clauses.append(
                f"WHEN {BUSINESS_DATE} <= DATE '{month_end}' THEN {value}"
            )
        slot_expr = expr(f"CASE {' '.join(when_clauses)} END")
        return slot_expr if one_slot_per_month else explode(slot_expr)

    def _monthly_cells(self, spec: FeatureSpec) -> list[str]:
        if not self.maps:
            return []
        slots = spec.slots()
        return [
            f"{self._cell(spec, measure, slot)} AS {measure}_{suffix}"
            for measure in MONTHLY_MEASURES
            for suffix, slot in enumerate(slots, start=1)
        ]

    def _cell(self, spec: FeatureSpec, measure: str, slot: Slot) -> str:
        """Return SQL for one monthly column. A null account never joins, so its values are null."""
        slot_index = self.slots.index(slot)
        month_index = slot[0].start.month - 1
        if measure == "trading_days":
            date_count_sql = self.calendar.trade_dates_sql(*slot)
            ratio_sql = per_session_sql(
                date_count_sql, spec.trade_sessions[month_index]
            )
            return (
                f"if({ACCOUNT} IS NOT NULL AND {date_count_sql} > 0, {ratio_sql}, NULL)"
            )
        if measure == "order_frequency":
            order_count_sql = self.maps.cell("order_quantity", slot_index)
            return per_session_sql(order_count_sql, spec.order_sessions[month_index])
        return self.maps.cell(measure, slot_index)
