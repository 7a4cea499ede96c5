"""Readers and writers for input tables, CSV folders, stored tables and scratch space."""
