"""Row-level column expressions for timestamps, prices, order classification and vectors."""
