"""Structured Streaming jobs that update tables as exports, replies and results arrive.

Rows can be late, out of order or duplicated. Late data must not be dropped, so no job sets a
watermark. Each final table matches the batch result regardless of arrival order and micro-batch
boundaries.
"""
