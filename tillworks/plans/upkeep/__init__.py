"""Incremental jobs that keep stored orders and users up to date between full loads.

Each job updates the tables in its target directory, which are seeded from the shop's tables. The
jobs are idempotent: rerunning with the same input makes no further changes.
"""
