"""lakeshore: batch and streaming ELT jobs for an order, customer and sales lakehouse.

The package turns raw order, customer and sales tables into checked staging tables
and reporting marts, keeps an incremental current-orders table, and reports on data
quality, job event logs and table files. Every job is a plain function from
DataFrames (or a session and a source folder) to a DataFrame, written with the
public DataFrame API so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
