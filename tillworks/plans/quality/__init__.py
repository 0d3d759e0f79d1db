"""Data quality jobs that find rows violating the shop's constraints, before or after loading."""
