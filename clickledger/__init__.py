"""Spend and funnel analytics for a pay-per-click job advertising platform, built on PySpark.

Importing the package starts no session and opens no connection.
"""
