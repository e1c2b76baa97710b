"""Structured Streaming jobs that update tables incrementally as files arrive.

They reuse the batch operators, so streaming output always converges to the batch result. There is
no watermark, because users backfill days months later and late data must never be dropped.
"""
