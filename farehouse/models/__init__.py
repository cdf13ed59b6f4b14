"""Models trained on the cleaned tables. Each is fitted on Spark and applied with joins or column expressions."""
