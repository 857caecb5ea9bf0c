"""Column expressions for bucketing, risk features and basic arithmetic. None of them triggers a Spark job."""
