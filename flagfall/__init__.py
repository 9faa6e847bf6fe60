"""Load, validate, maintain and analyse taxi trip records on Apache Spark."""
