"""Apply batches of corrections in bulk, with the same result as applying them sequentially.

The state *visible* to a request consists of the stored tables, the earlier committed batches and
the earlier requests in its own batch. Once the rolled-back batches are known, that state is derived
in a few ordered passes over the requests alone: the target row and its parents (``timelines``), the
rows that reference a deleted row (``references``), the recipe cost (``recipes``) and the shift
balance (``costs``). ``verdicts`` iterates over these passes to find the rolled-back batches, and
``outcome`` returns the changes made by the committed ones.

The stored tables are read only for the keys in the requests and are not part of the iteration.
"""
