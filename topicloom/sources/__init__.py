"""Readers and writers for input tables, raw landing files, stage folders and models."""
