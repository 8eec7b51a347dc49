"""Shopping event aggregations by type, day and user. Non-finite amounts are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.errors import VerificationError
from siftline.functions.numeric import finite_or_null, is_close, round_half_even, total
from siftline.functions.text import empty_to_null
from siftline.operators.anomalies import DEFAULT_Z_LIMIT, find_anomalies
from siftline.operators.ranking import with_row_number
from siftline.operators.reconcile import reconcile
from siftline.sources.csv_files import scan_csv
from siftline.workspace import materialize, run_concurrently, store

EVENT_SCHEMA = "event_id bigint, user_id bigint, event_type string, ts timestamp_ntz, amount double"

# Event types pivoted into per-user columns, and the subset that represent monetary transactions.
SHOPPING_TYPES = ("browse", "search", "basket", "payment", "reversal")
MONETARY_TYPES = ("payment", "reversal")

SUMMARY_STATEMENT = """
SELECT event_type,
       count(event_id) AS event_count,
       coalesce(sum(amount), 0) AS total_amount,
       avg(amount) AS average_amount
FROM (SELECT event_id,
             nullif(event_type, '') AS event_type,
             IF(abs(amount) < double('infinity'), amount, NULL) AS amount
      FROM {events})
GROUP BY event_type
"""


def summarize(events: DataFrame, keys: Sequence[str] = ("event_type",)) -> DataFrame:
    """Compute count, total and mean amount by ``event_type``, ``event_date`` or both, for batch or streaming input.

    Events with a null ID are excluded from the count, but their amounts are still aggregated. Null and empty
    types form one group.
    """
    return (
        _clean_events(events)
        .groupBy(*keys)
        .agg(F.count("event_id").alias("event_count"), *_amount_aggregates())
    )


def summarize_with_sql(events: DataFrame) -> DataFrame:
    """Compute the same per-type summary as ``summarize`` using Spark SQL."""
    return events.sparkSession.sql(SUMMARY_STATEMENT, events=events)


def reconcile_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two summaries by type: counts exactly, totals and means (rounded to 6 decimals) within a tolerance."""
    column_renames = {
        "event_count": "count",
        "total_amount": "total",
        "average_amount": "average",
    }
    comparators = {
        "count": F.equal_null,
        "total": is_close,
        "average": lambda a, b: is_close(round_half_even(a, 6), round_half_even(b, 6)),
    }
    left, right = (
        summary.withColumnsRenamed(column_renames) for summary in (left, right)
    )
    return reconcile(left, right, ["event_type"], comparators)


def compare_definitions(events: DataFrame) -> DataFrame:
    """Reconcile two common definitions of the summary in a single scan.

    The left side drops events without a type and counts non-null IDs. The right side keeps them and counts rows.
    """
    counts = [F.count("event_id").alias("ids"), F.count("*").alias("rows")]
    summary = materialize(
        _clean_events(events).groupBy("event_type").agg(*counts, *_amount_aggregates())
    ).frame
    id_summary = summary.where(F.isnotnull("event_type")).withColumnRenamed(
        "ids", "event_count"
    )
    return reconcile_summaries(
        id_summary, summary.withColumnRenamed("rows", "event_count")
    )


def run_event_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize event CSV files by type. Fails if the path is missing or the DataFrame and SQL results differ."""
    parsed = scan_csv(
        spark,
        source,
        EVENT_SCHEMA,
        lambda events: store(events.drop("user_id"), "events"),
    )
    return build_verified_summary(parsed)


def build_verified_summary(events: DataFrame) -> DataFrame:
    """Return the summary by type with row numbers. Raises ``VerificationError`` if the SQL result differs."""
    summary, sql_summary = run_concurrently(
        events.sparkSession,
        lambda: materialize(summarize(events)),
        lambda: materialize(summarize_with_sql(events)),
    )
    mismatch = (
        reconcile_summaries(summary.frame, sql_summary.frame)
        .where(F.col("verdict") != "match")
        .first()
    )
    if mismatch:
        raise VerificationError(
            f"The DataFrame and SQL summaries disagree: {mismatch.asDict()}"
        )
    return with_row_number(summary, [F.asc_nulls_last("event_type")])


def pivot_by_user(events: DataFrame) -> DataFrame:
    """Return one row per non-null ``user_id``, with event counts by type and payment and reversal totals."""
    event_type = F.col("event_type")
    row_count = F.count("*")
    return (
        _clean_events(events)
        .where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(event_type == name).alias(f"{name}_events")
                for name in SHOPPING_TYPES
            ),
            (row_count - F.count_if(event_type.isin(*SHOPPING_TYPES))).alias(
                "other_events"
            ),
            row_count.alias("total_events"),
            *(
                total(F.when(event_type == name, F.col("amount"))).alias(
                    f"{name}_amount"
                )
                for name in MONETARY_TYPES
            ),
        )
    )


def find_anomalous_days(
    events: DataFrame, z_limit: float = DEFAULT_Z_LIMIT
) -> DataFrame:
    """Return the days whose event count is a z-score outlier for that event type."""
    keys = ["event_type", "event_date"]
    daily_counts = (
        summarize(events, keys).select(*keys, "event_count").dropna(subset=keys)
    )
    return find_anomalies(daily_counts, "event_count", ["event_type"], z_limit)


def _clean_events(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "event_type": empty_to_null("event_type"),
            "event_date": F.to_date("ts"),
            "amount": finite_or_null("amount"),
        }
    )


def _amount_aggregates() -> list[Column]:
    return [
        total("amount").alias("total_amount"),
        F.avg("amount").alias("average_amount"),
    ]
