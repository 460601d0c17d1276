"""Readers and writers for source tables, CSV files, databases, caches and job outputs.

All paths accept any Hadoop file system URI.
"""
