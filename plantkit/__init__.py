"""plantkit: reshape, reconcile and time-series operators for renewable-plant operations data.

Three batch jobs are built from the operators in this package:

* price sync  - unpivot price sheets with one column per effective date and append
  the prices that moved to an effective-dated price history;
* claim sync  - select outages that qualify as insurance claims, clean their fields
  and plan tracker adds and updates, expanding a task template under new claims;
* telemetry   - ten-minute time-weighted average, minimum and maximum per sensor tag,
  stored by month.

Every operator is a lazy DataFrame-to-DataFrame function on built-in Spark SQL.
"""

__version__ = "0.1.0"
