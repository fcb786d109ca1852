"""Structured Streaming jobs that incrementally update tables and alerts as files arrive.

Records can arrive months late and must still be processed, so no job sets a watermark. Each job's
final result is independent of arrival order and micro-batch boundaries.
"""
