"""Each query must return the same results as its reference SQL."""

import pytest

from siftline.errors import InputError
from siftline.queries import (
    churn,
    logs,
    monitor,
    order_quality,
    products,
    sales,
)

# Free-text columns that the reference SQL cannot reproduce.
FREE_TEXT_COLUMNS = ("message", "sentence")

# Together, these queries cover every operator whose plan depends on input size.
SIZE_SENSITIVE_QUERIES = (
    logs.log_report,
    logs.log_bytes_box_stats,
    order_quality.winsorize_by_category,
    order_quality.repeated_key_check,
    sales.sales_pivot,
    sales.report_snapshot_history,
    monitor.monitor_backtest,
    churn.churn_feature_auc,
)


def test_monitor_rejects_empty_tables(spark, empty_tables):
    with pytest.raises(InputError, match="No order"):
        monitor.sales_monitor(spark, empty_tables)
