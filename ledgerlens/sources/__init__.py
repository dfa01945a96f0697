"""Readers, canonical loaders and writers for the bank's tables."""
