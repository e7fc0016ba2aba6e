"""Incremental intake and continuously revised reports."""
