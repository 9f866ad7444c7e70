"""Readers that turn landed responses and uploads into raw leads."""
