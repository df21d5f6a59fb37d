"""Whole jobs composed from the operators: the warehouse, ingest, reporting and the daily batch."""
