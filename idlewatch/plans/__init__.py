"""Complete jobs: each reads its input tables from a folder and returns a DataFrame.

Every job function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``. Jobs that must leave a table behind write it
below the session's shared checkpoint folder and return the written table.
"""
