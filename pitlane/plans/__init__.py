"""Warehouse tables and reports composed from the operators, layer by layer."""
