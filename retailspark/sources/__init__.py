"""Readers, declared schemas and writers for the shop tables."""
