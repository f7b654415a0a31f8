"""shoplens: a Spark-native real-time warehouse for an online shop.

It turns app launch logs, in-app actions, order messages and database change
records into daily active devices, order revenue, hourly comparisons, coupon-abuse
alerts, sale-detail search and a small document collection. Every computation is a
DataFrame function, so the same operators run over stored tables and inside
Structured Streaming micro-batches.
"""

__all__ = ["session", "schemas"]
