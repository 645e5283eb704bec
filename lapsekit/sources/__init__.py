"""Readers and writers: the transaction feed, CSV deliveries, scores and job outputs."""
