"""Structured Streaming versions of the catalogue jobs.

Stateful results (first edition per master, running runtime per release,
distinct releases per label) are kept by Spark's state store and checkpoint.
Each micro-batch writes the keys it changed, with their new values, to a
folder named after the batch id; a replayed batch after a restart rewrites
the same folder, so nothing is lost or doubled.  The result table is the
change log folded per key, which is exact because every kept value only
moves one way (a smaller first edition, a larger total, a larger count).
"""
