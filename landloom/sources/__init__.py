"""Readers and writers: declared schemas, map XML, listing JSON and published output directories."""
