"""Readers and writers: landed tables, the item topic, output tables."""
