"""Subscriber analytics on Spark: reports, load jobs and integrity jobs for an operator's
customer, subscription, usage, billing, payment, ledger and support data."""

__all__ = ["schema"]
