"""Reading inputs and storing results: Parquet tables, CSV deliveries and relational databases."""
