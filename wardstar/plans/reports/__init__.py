"""Warehouse reports. Each takes `tables`: a published snapshot, a table folder or a dict of DataFrames.

Facts are aggregated by id before joining dimension names, so hot keys do not skew the joins. Window functions
run only on data already aggregated to one row per month, insurer or hospital.
"""
