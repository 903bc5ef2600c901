"""Structured Streaming jobs that update tables incrementally.

Each function returns a stream writer whose checkpoint is stored with its output, so a restarted query resumes
where it stopped. Add a trigger and call ``start()``, or pass it to :func:`subtide.streaming.sinks.run_available_now`.

No job sets a watermark, because rows can arrive months late and must still be counted.
"""
