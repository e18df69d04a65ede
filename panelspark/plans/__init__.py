"""The study's Spark jobs.

Each module has up to three kinds of function:

* transforms, which take DataFrames, apply the business logic and return a DataFrame;
* stages, named ``store_...``, which read their inputs from a ``Workspace`` and write one table to it;
* jobs, which take ``(spark, source_dir)``, run all required steps from the raw tables and return the result.
"""
