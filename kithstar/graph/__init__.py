"""Iterative graph algorithms on the friend network.

Each step is a Spark job that writes a table to the shared checkpoint directory, so losing an
executor recomputes at most one step. Driver loops read only the counts and sums collected during
those writes.
"""
