"""Readers and writers: raw sources, stored models, CSV export and table storage."""
