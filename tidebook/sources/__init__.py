"""Readers and writers: feeds, the raw zone, stored tables, exports and the catalog."""
