"""Bank-statement validation, loading and audit-file reporting on Spark.

The package reads statement headers and statement lines as they are delivered
(all fields still text), normalises their mixed date and amount formats, checks
them against business and integrity rules, loads accepted statements into a
typed store and renders control totals, summary and detail views and one
namespaced ``JPK_WB`` audit XML document per statement.

Every job is a DataFrame plan: set-based over all deliveries and statements at
once, with rules keyed on ``(delivery_id, statement_no)``.

Layout:

* ``functions``  column expressions: key form, amount and date parsing, formatting
* ``sources``    tables and delivered files in, staging
* ``operators``  rules, integrity checks, acceptance, reports, document rendering
* ``plans``      jobs that write: the typed store, dimensions, logs, documents
* ``streaming``  exactly-once ingestion of new deliveries
* ``jobs``       one callable per query, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
