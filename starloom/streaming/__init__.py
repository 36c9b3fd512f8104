"""Structured Streaming jobs that incrementally update stored tables as data arrives.

None of them sets a watermark, because late data must never be dropped. Results are independent of micro-batch
boundaries, arrival order and restarts.
"""
