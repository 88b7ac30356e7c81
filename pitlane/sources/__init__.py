"""Readers and writers: raw feed tables, seeds, landed JSON pages and layer tables."""
