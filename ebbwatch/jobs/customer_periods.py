"""SCD Type 2 table of customer attributes that handles late-arriving and backdated changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.columns import ACCOUNT, PROFILE_COLUMNS
from ebbwatch.operators.validity import (
    VALID_FROM,
    VALID_TO,
    get_latest_records,
    with_validity_periods,
)
from ebbwatch.runtime import cached
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import CUSTOMER_HISTORY
from ebbwatch.sources.upsert_table import UpsertTable

_KEY_COLUMNS = [ACCOUNT, VALID_FROM]


class CustomerPeriods:
    """Stores every account-day received and flags the rows that start a validity period.

    No-op changes are retained because they can start a period once a late change is inserted
    before them. Each merge upserts only the changed rows, committed atomically as one version.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            f"{CUSTOMER_HISTORY.schema.toDDL()}, starts_period boolean, {VALID_TO} date"
        )
        self._table = UpsertTable(spark, f"{base_dir}/table", schema, _KEY_COLUMNS)
        self._quarantine = TableStore(spark, f"{base_dir}/quarantine")

    def merge_all(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Merge named deliveries in order, skipping those already merged."""
        for name, delivery_df in deliveries.items():
            if not self._quarantine.has(f"delivery={name}"):
                self.merge(name, delivery_df)

    def merge(self, name: str, delivery_df: DataFrame) -> None:
        """Recompute validity periods for affected accounts and quarantine rows with null keys."""
        df = CUSTOMER_HISTORY.conform(delivery_df)
        has_key = col(ACCOUNT).isNotNull() & col(VALID_FROM).isNotNull()
        accounts_df = df.filter(has_key).select(ACCOUNT).distinct()
        with cached(
            self._table.read().join(accounts_df, ACCOUNT, "left_semi")
        ) as existing_df:
            combined_df = existing_df.select(*df.columns).union(df.filter(has_key))
            updated_df = with_validity_periods(
                get_latest_records(combined_df, _KEY_COLUMNS)
            )
            self._table.apply(
                self._table.next_version(), updated_df.subtract(existing_df)
            )
        # Write the quarantine last because it also serves as the delivery's completion marker.
        self._quarantine.save(f"delivery={name}", df.filter(~has_key))

    def read(self) -> DataFrame:
        """Return one row per period. An account's periods are contiguous, the last open-ended."""
        periods_df = self._table.read().filter("starts_period")
        return periods_df.select(*_KEY_COLUMNS, VALID_TO, *PROFILE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return rows with a null account or date, tagged with their source ``delivery``."""
        schema = f"{CUSTOMER_HISTORY.schema.toDDL()}, delivery string"
        return self._quarantine.load_partitions(schema=schema)
