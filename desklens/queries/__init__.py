"""Built-in queries: functions of ``(spark, data_dir)`` over a folder of help-desk tables.

Their docstrings distinguish three populations:

* *rows* are all rows of the export, including duplicates;
* *processed tickets* are the rows that have a customer, which are the ones that the ETL keeps;
* *distinct tickets* are the deduplicated tickets, with or without a customer.

Labels and ids are matched exactly, null is a separate label, days and hours are UTC, and nothing
is rounded. Queries that run a job write its output to a scratch folder and return that output.
Where a result can be expressed in plain SQL, a reference statement (in DuckDB's dialect) follows
the query, and the tests check that the two match.
"""
