"""Incremental processing: versioned ingestion, current snapshots and maintained tables.

Published tables are republished whole.  Each published version lands in its
own folder, ``<landing>/version=<yyyyMMddTHHmmssZ>/``; a Structured Streaming
file source notices new files, the checkpoint remembers which were taken,
and every sink is written so that replaying a micro-batch after a failure
gives the same result.
"""
