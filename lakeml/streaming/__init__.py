"""Incremental and streaming jobs: landing, feature refresh, scoring, daily counts.

Every job records its progress durably (a Structured Streaming checkpoint
or a progress table) in the shared workspace folder, and writes its output
idempotently, so a stop and restart neither loses nor repeats input.
"""
