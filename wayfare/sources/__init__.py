"""Readers and writers of survey inputs and outputs."""
