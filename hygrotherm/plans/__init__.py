"""Batch jobs composed from the operators: backfills, reports and table maintenance."""
