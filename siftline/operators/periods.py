"""Period-over-period comparison of the latest N days with the preceding N days."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import ColumnOrName
from siftline.functions.numeric import percent_change, total


@dataclass(frozen=True)
class Periods:
    """Two consecutive periods of ``days`` days, the later ending on ``end``. Both are empty if ``end`` is None."""

    end: datetime.date | None
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A period lasts at least one day, not {self.days}")

    @classmethod
    def ending_with(cls, df: DataFrame, date_col: ColumnOrName, days: int) -> "Periods":
        """Create periods anchored to the latest date in the data rather than the current date."""
        return cls(df.agg(F.max(date_col)).first()[0], days)

    def bounds(self) -> dict[str, Column]:
        """Return the inclusive start and end dates of both periods."""
        end = F.lit(self.end).cast("date")
        return {
            "current_start": F.date_sub(end, self.days - 1),
            "current_end": end,
            "previous_start": F.date_sub(end, 2 * self.days - 1),
            "previous_end": F.date_sub(end, self.days),
        }

    def totals(self, date_col: str, measure: str) -> list[Column]:
        """Build the ``current_<measure>``, ``previous_<measure>`` and ``change_pct`` aggregates."""
        return _period_totals(self._age(date_col), measure, self.days)

    def compare(
        self, df: DataFrame, date_col: str, measure: str, groups: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``totals`` for each group with rows in either period. A period with no rows totals 0."""
        recent_df = df.where(self._age(date_col).between(0, 2 * self.days - 1))
        return recent_df.groupBy(*groups).agg(*self.totals(date_col, measure))

    def _age(self, date_col: str) -> Column:
        return F.datediff(F.lit(self.end).cast("date"), date_col)


def compare_rolling_periods(
    daily_df: DataFrame, date_col: str, measure: str, days: int
) -> DataFrame:
    """Compute the period-over-period comparison as of each date in a daily series.

    Each row is exploded to the ``2 * days`` dates whose periods contain it, which avoids a global window.
    """
    exploded = daily_df.select(
        date_col,
        measure,
        F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("_age"),
    )
    return (
        exploded.groupBy(F.date_add(date_col, "_age").alias(date_col))
        .agg(
            *_period_totals(F.col("_age"), measure, days),
            F.min("_age").alias("_youngest"),
        )
        .where(F.col("_youngest") == 0)
        .drop("_youngest")
    )


def overall_change_aggregates(measure: str) -> list[Column]:
    """Build aggregates that roll up per-group comparisons into both period totals and their percent change."""
    return _comparison_columns(
        total(f"current_{measure}"), total(f"previous_{measure}"), measure
    )


def best_and_worst_aggregates(label: str, measure: str) -> list[Column]:
    """Build aggregates that select ``best_<label>``, ``worst_<label>`` and their changes from per-group comparisons.

    Groups with a null change are excluded. Ties are broken by current total descending, then label ascending.
    """
    change = F.col("change_pct")
    negated_total = F.negative(f"current_{measure}")
    aggregates = []
    for prefix, sort_value, agg_func in (
        ("best", F.negative(change), F.max),
        ("worst", change, F.min),
    ):
        sort_key = F.when(
            F.isnotnull(change), F.struct(sort_value, negated_total, label)
        )
        aggregates.append(F.min_by(label, sort_key).alias(f"{prefix}_{label}"))
        aggregates.append(agg_func(change).alias(f"{prefix}_change_pct"))
    return aggregates


def _period_totals(age_days: Column, measure: str, days: int) -> list[Column]:
    amount = F.col(measure)
    current = total(F.when(age_days.between(0, days - 1), amount))
    previous = total(F.when(age_days.between(days, 2 * days - 1), amount))
    return _comparison_columns(current, previous, measure)


def _comparison_columns(
    current: Column, previous: Column, measure: str
) -> list[Column]:
    return [
        current.alias(f"current_{measure}"),
        previous.alias(f"previous_{measure}"),
        percent_change(current, previous).alias("change_pct"),
    ]
