"""Delivery and revenue reports over the warehouse."""
