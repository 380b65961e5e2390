"""Structured Streaming versions of the catalogue and price jobs.

Every stream records its progress in a checkpoint folder, so a stopped job
resumes where it left off. File sinks are exactly-once through their commit
log. Keyed tables updated per micro-batch (the streamed catalogue, current
prices) are merge-on-read logs: each batch writes only the rows it changes
as a delta keyed by its batch id, and readers keep the newest version of
each key, so a replayed batch rewrites the same delta and cannot apply its
changes twice.
"""
