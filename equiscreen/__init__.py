"""Equity screening on Spark.

Screens listed German stocks for a likely gain of at least 15% over the next
126 trading days, then checks their accounts.  Every step is a DataFrame
transformation over all tickers at once: the ticker is a column, never a loop
variable.

Subpackages:

* ``sources``   -- readers of the raw tables and writers of the published files.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame steps (bars, features, macro grid,
  statistics, model fitting, diagnostics, rules, cascade, report).
* ``plans``     -- whole jobs that read the raw tables from a folder.
* ``streaming`` -- incremental versions of the bar and profile merges.
"""

__version__ = "0.1.0"
