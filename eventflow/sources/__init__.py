"""Stored topic tables, topic streams and relational table targets."""
