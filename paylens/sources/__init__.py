"""Readers and writers for the loan tables."""
