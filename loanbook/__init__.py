"""loanbook: loan repayment and delinquency analytics on Spark DataFrames.

Given a business date D, the library turns four warehouse extracts (the daily
application snapshots, the ledger of scheduled charges, and a partner bank's
per-term plan and per-loan summary) into one row per loan holding its
outstanding balances, overdue terms and days, penalties, fees and collections.

Sub-packages:

* ``sources``   -- readers with declared schemas, and the sinks (JDBC, tables, folders)
* ``functions`` -- reusable ``Column`` expressions (due day, maturity, charge kinds)
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks and reports
* ``plans``     -- whole jobs: daily refresh, history, backfill, and table-level entry points
* ``streaming`` -- Structured Streaming versions of the per-loan rollups
"""

from loanbook.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
