"""Structured Streaming jobs that incrementally update tables as files and rows arrive.

Data can arrive months late, so there are no watermarks: late rows are never dropped, and the stored tables serve as
the state. After each micro-batch, a table matches what the batch job would compute from all rows received so far.
"""
