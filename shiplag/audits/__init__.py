"""Data-quality reports on exports, on the feed and on the warehouse."""
