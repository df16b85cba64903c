"""Readers and writers: input tables, archives, listings, manifests and layers."""
