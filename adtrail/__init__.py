"""adtrail: last-paid-click marketing attribution and ad-spend analytics on Spark.

The library turns four raw inputs -- website visits (``sessions``), CRM sales
leads (``leads``) and two ad platforms' daily spend records (``vk_ads``,
``ya_ads``) -- into an attribution mart, a campaign cost mart and the
dashboard reports built on them.  Every step is a plain function from
DataFrames to DataFrames made of built-in Spark expressions, so Catalyst
plans it and the work scales out with the cluster.
"""

__all__ = ["schemas", "session"]
