"""Column expressions: table-wide cleaning and scoring as native Spark code."""
