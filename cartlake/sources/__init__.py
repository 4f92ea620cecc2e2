"""Readers and writers for storage, catalogs and external services."""
