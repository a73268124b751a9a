"""Structured Streaming versions of the jobs: payments deduplicated, routed and
totalled as they arrive, requests recorded continuously, feeds upserted as files
land.  Each keeps its progress in a checkpoint folder, so a restart neither loses
nor repeats input."""
