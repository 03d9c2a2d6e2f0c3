"""E-commerce click, mirroring and payment analytics on Spark DataFrames.

Three families of jobs share one set of column transformations:

* click metrics: landed click messages become page views, unique visitors and
  new versus returning visitors per channel (and per area, carrier and browser)
  by hour, day and month, in batch or as a restartable stream;
* database mirroring: row-change events are applied cell by cell to keyed
  mirror tables, in batch or as a restartable stream;
* payment reports: mirrored orders become amount and count per payment method
  by day, month and year.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
