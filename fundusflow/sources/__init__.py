"""Readers for the input tables: file listings, manifests, token rows and checkpoints."""
