"""Apply a log of write batches in bulk, with the same result as serial execution.

``statements`` orders the requests, ``verdicts`` identifies the batches that fail, and ``outcome``
computes the final tables and costs from the batches that succeed.
"""
