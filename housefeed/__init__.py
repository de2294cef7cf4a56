"""Housing-market feed pipeline on Apache Spark.

Lands delivered CSV feeds (mortgage approvals, a regional house price index
and property sales) into bronze, silver and gold tables with Structured
Streaming, and offers the building blocks as plain DataFrame functions.
"""
