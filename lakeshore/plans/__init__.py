"""Runnable jobs: models, current-state reports, loads, checks and analyses.

Functions named after a job take ``(spark, folder)``, where ``folder`` is the
landing folder of the raw tables, and return the job's result as a DataFrame.
Stored tables go under the lakehouse root of the session (see
``lakeshore.sources.storage.lakehouse_root``).
"""
