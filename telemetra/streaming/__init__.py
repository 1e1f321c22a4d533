"""Incremental file-stream versions of the batch jobs.

Each stream reads newly arrived files only, hands every micro-batch to the
same refinement the batch job uses (``foreachBatch``), and commits progress
to its checkpoint after the batch's table writes. No watermark is used:
late rows are kept, and keyed upserts make replays harmless.
"""
