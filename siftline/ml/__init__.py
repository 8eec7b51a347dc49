"""Binary classification utilities that complement Spark ML with exact splitting, preprocessing and metrics."""
