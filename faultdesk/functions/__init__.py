"""Business rules and small formulas, each defined once as a Spark SQL expression string.

Unlike a ``Column``, a SQL string can be used in both catalog views and DataFrames, so batch jobs,
streaming queries and views share the same logic.
"""
