"""Readers for the shop's tables, its CSV exports, its product feed and its incoming messages."""
