"""The batch jobs.

Each takes a session and a ``source`` of tables (see ``sources.shop.Shop``) and returns its result
as a DataFrame. A job that stores tables also takes a ``target_dir`` for them, by default a new
folder in the cluster's shared folder.
"""
