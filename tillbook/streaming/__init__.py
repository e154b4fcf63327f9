"""Structured Streaming jobs for the live sales feed.

Each job processes the reports received since its last run, updates its tables in ``out_dir`` and
returns the full current table. If ``poll_seconds`` is set, it keeps running and polls for new reports
at that interval. Offsets and state are also checkpointed in ``out_dir``, so an interrupted job
resumes without losing or duplicating reports.

Stores can restate weekly sales months later, and these late updates must not be dropped. Only the hourly windows
set a watermark: they use the send time as event time and write late reports to a separate table.
"""
