"""Batch jobs that move data: extract, transform, stage, load, merge and backfill."""
