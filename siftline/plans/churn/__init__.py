"""Subscriber churn: churn rates, attributes associated with churn, and a prediction model."""
