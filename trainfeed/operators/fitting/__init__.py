"""Fit linear heads to feature vectors.

Rows stay on the executors; only parameters and metrics are collected to the driver.

* ``minibatch`` reads batches in a fixed order from a stored feed (``feeds``), for one or more
  learning rates. Large steps are distributed as one job each (``workers``), and small steps run in
  ``lockstep``. Single-worker training uses ``relay``.
* ``full_batch`` uses the entire table in every step and requires no ordering.
* ``grouped`` and ``grouped_full_batch`` do the same for all groups of a table in parallel.
"""
