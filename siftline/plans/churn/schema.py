"""Subscriber schema. A row is labelled if its ``churn`` is 1 (churned) or 0 (retained)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY, LABEL = "customer_id", "churn"
CUSTOMER_SCHEMA = (
    "customer_id string, gender string, senior int, tenure_months int, monthly_charges double, "
    "total_charges double, contract string, payment_method string, num_services int"
)
LABELLED_SCHEMA = f"{CUSTOMER_SCHEMA}, churn int"

NUMERIC_ATTRIBUTES = (
    "senior",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_services",
)
CATEGORICAL_ATTRIBUTES = ("contract", "gender", "payment_method", "senior")


def is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def labelled(subscribers: DataFrame) -> DataFrame:
    return subscribers.where(is_labelled())


def model_features(subscribers: DataFrame) -> list[str]:
    """Return all column names except the key and the label."""
    return [name for name in subscribers.columns if name not in (KEY, LABEL)]
