"""Sales monitoring: period-over-period comparisons and daily anomaly detection."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import InputError
from siftline.functions.numeric import total
from siftline.functions.text import format_percent, format_signed_percent
from siftline.operators.anomalies import (
    DEFAULT_Z_LIMIT,
    count_expanding_anomalies,
    find_anomalies,
    find_anomalies_iteratively,
    with_z_scores,
)
from siftline.operators.joins import attach_scalars
from siftline.operators.periods import (
    Periods,
    best_and_worst_aggregates,
    compare_rolling_periods,
    overall_change_aggregates,
)
from siftline.operators.ranking import with_row_number
from siftline.plans.orders.cleaning import (
    FillPrices,
    preprocess_for_monitor,
    prepare_orders,
)
from siftline.plans.orders.digest import build_order_digest, impute_cell_prices
from siftline.plans.orders.schema import scan_orders
from siftline.sources.snapshots import Snapshot, SnapshotStore
from siftline.workspace import Measured, materialize, store

PERIOD_DAYS = 30
BRIEFING_LINES = 3
# Applied iteratively, the default threshold of 2 would eventually remove normal days.
ITERATIVE_Z_THRESHOLD = 3.0

# Statuses in order of severity, and the sales change and anomaly count thresholds that each trigger danger.
STATUSES = ("normal", "warning", "danger")
DANGER_CHANGE_PCT = -20
DANGER_ANOMALY_DAYS = 3

# Dimensions available for sales breakdowns, in addition to date and category.
BREAKDOWNS = ("region", "discount_group")
SUMMARY_TABLE = "summary"
SUMMARY_SCHEMA = (
    "orders bigint, total_sales double, average_order double, current_start date, current_end date, "
    "previous_start date, previous_end date, current_sales double, previous_sales double, "
    "change_pct double, anomaly_days bigint, status string"
)


def health_status(change_pct: Column, anomaly_days: Column) -> Column:
    """Return danger for a steep decline or several anomalies, warning for any decline or anomaly, else normal."""
    normal, warning, danger = STATUSES
    return (
        F.when(
            (change_pct <= DANGER_CHANGE_PCT) | (anomaly_days >= DANGER_ANOMALY_DAYS),
            danger,
        )
        .when((change_pct < 0) | (anomaly_days > 0), warning)
        .otherwise(normal)
    )


def build_monitor_digest(
    raw: DataFrame, breakdowns: Sequence[str] = BREAKDOWNS
) -> DataFrame:
    return build_daily_digest(prepare_orders(raw), breakdowns)


def build_daily_digest(
    orders: DataFrame, breakdowns: Sequence[str] = (), runs: Sequence[str] = ()
) -> DataFrame:
    """Aggregate orders into a daily digest. Invalid rows are included because their prices count toward the medians."""
    orders = preprocess_for_monitor(orders).withColumns(
        {
            "order_date": F.when(F.isnotnull("quantity"), F.col("order_date")),
            "discount_group": format_percent("discount"),
        }
    )
    return build_order_digest(orders, ["order_date", *breakdowns], runs)


def get_valid_cells(digest: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Return the cells of a stored daily digest that are valid under the monitor preset, with their sales."""
    valid_cells = impute_cell_prices(digest, FillPrices.for_monitor, runs).where(
        "order_date IS NOT NULL AND priced_rows > 0"
    )
    return valid_cells.drop("quantity", "priced_rows", "decimal_sales")


@dataclass(frozen=True)
class SalesMonitor:
    """Computes the monitoring tables from the daily sales cells of orders cleaned with the monitor preset."""

    cells: Measured
    period_days: int = PERIOD_DAYS
    z_limit: float = DEFAULT_Z_LIMIT

    @classmethod
    def of(
        cls,
        raw: DataFrame,
        breakdowns: Sequence[str] = BREAKDOWNS,
        period_days: int = PERIOD_DAYS,
        z_limit: float = DEFAULT_Z_LIMIT,
    ) -> "SalesMonitor":
        """Build a monitor from raw orders in one scan. Pass only the breakdowns you need."""
        return cls.from_digest(
            store(build_monitor_digest(raw, breakdowns), "digest"), period_days, z_limit
        )

    @classmethod
    def from_digest(
        cls,
        digest: DataFrame,
        period_days: int = PERIOD_DAYS,
        z_limit: float = DEFAULT_Z_LIMIT,
    ) -> "SalesMonitor":
        """Build a monitor from the stored output of ``build_monitor_digest``."""
        return cls(materialize(get_valid_cells(digest)), period_days, z_limit)

    @property
    def has_orders(self) -> bool:
        return self.cells.rows > 0

    @cached_property
    def periods(self) -> Periods:
        return Periods.ending_with(self.cells.frame, "order_date", self.period_days)

    def daily_sales(self, *group_columns: str) -> Measured:
        """Aggregate sales by group and date. Days without orders are omitted."""
        return self.cells.derive(
            self.cells.frame.groupBy(*group_columns, "order_date").agg(
                F.sum("sales").alias("sales")
            )
        )

    def summary(self) -> DataFrame:
        """Return one row with the key metrics, period-over-period comparison, anomaly count and status."""
        metrics = self._scored_days.agg(
            total("orders").alias("orders"),
            total("sales").alias("total_sales"),
            F.try_divide(F.sum("sales"), F.sum("orders")).alias("average_order"),
            *(bound.alias(name) for name, bound in self.periods.bounds().items()),
            *self.periods.totals("order_date", "sales"),
            F.count("direction").alias("anomaly_days"),
        )
        return _with_status(metrics)

    def daily_trend(self) -> DataFrame:
        """Return each day's sales, z-score and anomaly direction, with both axes scaled to 0..1 for plotting."""
        numbered_days = with_row_number(
            self.cells.derive(self._scored_days), ["order_date"], name="day_no"
        )
        axis_bounds = self._scored_days.selectExpr(
            "count(1) AS days", "min(sales) AS lowest", "max(sales) AS highest"
        )
        return attach_scalars(numbered_days, axis_bounds).selectExpr(
            "order_date",
            "sales",
            "z_score",
            "direction",
            "(day_no - 1) / greatest(days - 1, 1) AS x_scaled",
            "coalesce(try_divide(sales - lowest, highest - lowest), 0) AS y_scaled",
        )

    def changes_by_dimension(self) -> DataFrame:
        """Compare periods for each category and each region, ranked by current sales descending."""
        unpivoted = self.cells.frame.unpivot(
            ["order_date", "sales"], ["category", "region"], "dimension", "label"
        )
        changes = self.periods.compare(
            unpivoted, "order_date", "sales", ["dimension", "label"]
        )
        return with_row_number(
            changes, [F.desc("current_sales"), "label"], ["dimension"]
        )

    def changes_by_length(self, period_lengths: Sequence[int]) -> DataFrame:
        """Return the overall change and the categories with the best and worst change for each period length in days."""
        return reduce(
            DataFrame.unionByName, map(self._change_with_movers, period_lengths)
        )

    def discount_effect(self) -> DataFrame:
        """Aggregate orders and sales by discount level, ranked by average sales descending."""
        discount_metrics = self.cells.frame.groupBy("discount_group").agg(
            F.sum("id_count").alias("orders"),
            (F.sum("sales") / F.sum("row_count")).alias("average_sales"),
            F.sum("sales").alias("total_sales"),
        )
        return with_row_number(
            self.cells.derive(discount_metrics),
            [F.desc("average_sales"), "discount_group"],
        )

    def briefing(self, max_lines: int = BRIEFING_LINES) -> DataFrame:
        """Return up to ``max_lines`` lines, in order: overall change, best category, worst category, anomaly count."""
        anomaly_count = self._scored_days.agg(
            F.count("direction").alias("anomaly_days")
        )
        metrics = attach_scalars(
            self._change_with_movers(self.period_days), anomaly_count
        )
        selected_lines = F.slice(
            F.array_compact(F.array(*_briefing_lines(self.period_days))), 1, max_lines
        )
        return metrics.select(
            F.posexplode(selected_lines).alias("index", "line")
        ).selectExpr("index + 1 AS line_no", "line.*")

    def segment_anomalies(self) -> DataFrame:
        """Detect anomalous days independently within each (region, category) segment."""
        segment_columns = ["region", "category"]
        return find_anomalies(
            self.daily_sales(*segment_columns), "sales", segment_columns, self.z_limit
        )

    def hidden_anomalies(self, z_limit: float = ITERATIVE_Z_THRESHOLD) -> DataFrame:
        """Iteratively detect anomalous days per category, including those masked by larger outliers."""
        anomalies = find_anomalies_iteratively(
            self.daily_sales("category").frame, "sales", ["category"], z_limit
        )
        return anomalies.select(
            "category", "order_date", "round_no", "sales", "z_score"
        )

    def backtest(self) -> DataFrame:
        """Compute the status for each historical ``as_of`` date, using only the daily sales up to that date."""
        daily = self._days.derive(
            self._days.frame.selectExpr("order_date AS as_of", "sales")
        )
        changes = compare_rolling_periods(
            daily.frame, "as_of", "sales", self.period_days
        )
        anomaly_counts = count_expanding_anomalies(
            daily, "as_of", "sales", self.z_limit
        )
        return _with_status(
            changes.join(
                anomaly_counts.withColumnRenamed("anomalies", "anomaly_days"), "as_of"
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the snapshot tables, keyed by name."""
        return {
            SUMMARY_TABLE: self.summary(),
            "daily_sales": self.daily_trend(),
            "period_changes": self.changes_by_dimension(),
            "discount_effect": self.discount_effect(),
            "briefing": self.briefing(),
        }

    @cached_property
    def _days(self) -> Measured:
        aggregates = [F.sum("row_count").alias("orders"), F.sum("sales").alias("sales")]
        return materialize(self.cells.frame.groupBy("order_date").agg(*aggregates))

    @cached_property
    def _scored_days(self) -> DataFrame:
        return with_z_scores(self._days, "sales", limit=self.z_limit)

    def _change_with_movers(self, days: int) -> DataFrame:
        periods = replace(self.periods, days=days)
        return periods.compare(
            self.cells.frame, "order_date", "sales", ["category"]
        ).agg(
            F.lit(days).alias("period_days"),
            *overall_change_aggregates("sales"),
            *best_and_worst_aggregates("category", "sales"),
        )


def run_sales_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    period_days: int = PERIOD_DAYS,
    z_limit: float = DEFAULT_Z_LIMIT,
) -> Snapshot:
    """Run the sales monitor on order CSV files and save its tables as a new snapshot.

    Fails if the input or one of its columns is missing, or if no valid orders remain after cleaning.
    """
    monitor = scan_orders(
        spark,
        source,
        lambda raw: SalesMonitor.of(raw, BREAKDOWNS, period_days, z_limit),
    )
    if not monitor.has_orders:
        raise InputError(f"No order in {source} has a valid date, quantity and price")
    return SnapshotStore(spark, output).add(monitor.tables())


def _with_status(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "status", health_status(F.col("change_pct"), F.col("anomaly_days"))
    )


def _briefing_lines(days: int) -> list[Column]:
    """Return the candidate briefing lines in order. Lines that do not apply evaluate to null."""
    change_pct = F.col("change_pct")
    anomaly_days = F.col("anomaly_days")

    def build_overall_line(kind: str, verb: str) -> Column:
        template = (
            f"Sales {verb} in the last {days} days: %s against the {days} days before."
        )
        return _build_briefing_line(
            kind,
            F.format_string(template, format_signed_percent(change_pct)),
            change_pct,
        )

    def build_category_line(kind: str, template: str) -> Column:
        category = F.col(f"{kind}_category")
        category_change = F.col(f"{kind}_change_pct")
        return _build_briefing_line(
            kind,
            F.format_string(template, category, format_signed_percent(category_change)),
            category_change,
            category,
        )

    no_baseline = _build_briefing_line(
        "no_baseline",
        F.lit(f"The previous {days} days had no sales to compare with."),
        change_pct,
    )
    return [
        F.when(change_pct >= 0, build_overall_line("rise", "rose"))
        .when(change_pct < 0, build_overall_line("fall", "fell"))
        .otherwise(no_baseline),
        F.when(
            F.isnotnull("best_category"),
            build_category_line("best", "%s moved best among the categories, at %s."),
        ),
        F.when(
            F.expr("worst_category != best_category"),
            build_category_line("worst", "%s moved worst, at %s, and needs watching."),
        ),
        _build_briefing_line(
            "anomalies",
            F.format_string("Days with unusual sales: %d.", anomaly_days),
            anomaly_days.cast("double"),
        ),
    ]


def _build_briefing_line(
    kind: str, sentence: Column, metric: Column, subject: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(subject).cast("string").alias("subject"),
        metric.alias("figure"),
        sentence.alias("sentence"),
    )
