"""Storage layer: warehouse tables and scratch tables for intermediate results."""
