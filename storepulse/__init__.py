"""storepulse: e-commerce activity analytics on Spark DataFrames and Structured Streaming.

App logs and database change records become daily-active-device tables,
order-value totals, coupon-abuse alerts and a searchable sale table, in batch
and streaming form. See README.md for the job list.
"""

__version__ = "0.1.0"
