"""Data quality audits and profiling for stored and inbound tables.

Issues are only reported; rows are never rejected or repaired.
"""
