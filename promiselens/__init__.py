"""Delivery-promise analytics on Spark.

From order lines, stock allocations, supplier schedules and public holidays,
the package measures delays in business days, finds lines held up by another
line of the same order, gives every late line one responsibility code, and
builds lateness indicators by line and by order.  Every job is a function
from DataFrames to a DataFrame built on Spark's own operators.
"""

__version__ = "0.1.0"
