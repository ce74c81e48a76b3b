"""Structured Streaming versions of the jobs, for input files that arrive throughout the day.

Each `start_*` function returns a running query. By default it processes all available input and
stops; restarting it with the same checkpoint resumes where it left off. None of the streams uses a
watermark, because pages fetched days late must still be processed.
"""
