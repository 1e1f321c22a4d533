"""Batch jobs that refine raw feeds and upsert into stored tables."""
