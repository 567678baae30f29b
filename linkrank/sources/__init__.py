"""Readers for the link-graph tables and edge-list text."""
