"""Readers and writers for input tables, daily batches, URL lists, warehouses and state tables."""
