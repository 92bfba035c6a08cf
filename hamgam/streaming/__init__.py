"""Streaming jobs that update their results incrementally as files arrive.

Each call processes the files added since the previous call and returns the current result. Rows
can arrive days late and must not be dropped, so there are no watermarks: every result is built
from aggregates that are independent of arrival order.
"""
