"""Instalment-loan risk analytics on Spark.

The package turns account, instalment, payment and device-usage tables into
per-customer repayment histories, lag and rolling-row behaviour features, a
boosted-tree model of next-month 30-day delinquency, risk tiers with follow-up
actions, and evaluation reports. Every job is a lazy DataFrame plan; only small,
bounded summaries (quantile edges, bucket totals, a fitted model) reach the
Spark driver.
"""

__version__ = "0.1.0"
