"""NumPy recurrences that run inside Spark tasks.

A kernel only fits one model spec to a batch of histories. Candidate selection, ranking and the
fallback when no spec can be fitted are handled by the DataFrame code in ``tiercast.models``.
"""
