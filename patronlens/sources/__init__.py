"""Readers and writers: order tables, CSV exports and uploads, and the model store."""
