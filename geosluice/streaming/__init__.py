"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter``, so the caller chooses the trigger. All jobs store their
checkpoint alongside their output and resume from it without losing or duplicating rows. None uses
a watermark: files and features can arrive arbitrarily late and must still be processed.
"""
