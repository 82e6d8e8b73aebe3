"""Readers and writers for tables, databases, dumps, exports, saved state and scratch space."""
