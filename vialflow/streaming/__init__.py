"""Structured Streaming jobs that incrementally update results as bookings and changes arrive.

Changes can arrive days late and must still be processed, so no job sets a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
