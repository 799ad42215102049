"""Warehouse, document and graph analytics for bike-share networks, built on PySpark."""
