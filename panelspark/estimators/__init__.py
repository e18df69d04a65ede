"""Statistical estimators.

Each estimator reduces its input with Spark aggregations. NumPy code on the driver only receives sufficient statistics,
whose size depends on the number of periods, cohorts or covariates, never on the number of units.
"""
