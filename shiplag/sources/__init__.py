"""Readers and writers for CSV exports, the order feed, the warehouse and published results."""
