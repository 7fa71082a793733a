"""Structured Streaming versions of the pipeline steps.

Each step accepts ``every``, a trigger interval such as ``"1 minute"``. If it is set, the call
returns while the query keeps running. Otherwise the query processes all available data and stops.
In both cases a later call with the same table resumes from the checkpoint. Late data is never
dropped.
"""
