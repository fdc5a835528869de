"""innkeep: lodging operations analytics on Spark.

Bookings, parking, restaurant tables and staff shifts arrive as request feeds.
innkeep checks them for integrity, admits them in arrival order, prices stays,
accrues payroll and answers revenue, guest and staffing reports, in batch or as
Structured Streaming jobs.  Every job is a DataFrame plan; nothing is collected
to the Spark driver.
"""

__all__ = ["session", "schema"]
