"""Small Spark ML models trained on audit tables to reduce the cost of later audits."""
