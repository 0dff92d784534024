"""Parsing jobs and named queries over the keyed charges and payments tables.

Each function takes DataFrames and returns a DataFrame; nothing is
collected. ``carepay.jobs`` wires them to tables on storage.
"""
