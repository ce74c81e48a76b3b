"""ETL jobs. All take their dates as arguments and are safe to rerun."""
