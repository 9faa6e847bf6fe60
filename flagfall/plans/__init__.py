"""Trip reports, built as lazy DataFrame plans.

Trips must have normalized column names (see ``operators.columns.normalize_column_names``), so every
report works on either service. Reports aggregate by zone id before joining the lookup, so the
large shuffle moves integers instead of labels and busy zones do not skew the join.
"""
