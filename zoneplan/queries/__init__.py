"""Ready-to-run queries for one planning cycle, each a function of ``(spark, data_dir)``.

``cycle`` defines the cycle's dates. Queries write any output to a new folder in the shared scratch
space; to use custom dates and folders, call the jobs in ``zoneplan.plans`` instead. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
