"""Batch jobs.

Every job is a function of a session and a ``source``: a dataset folder, or an open ``Dataset``. It
returns a DataFrame. A job that writes also takes a ``target`` folder, which may be the source
itself, and publishes all its tables there at once. Without a target it makes a trial run into a
temporary folder.

A ``.sql`` file beside a job states the same result in plain SQL; see ``plantledger.specs``.
"""
