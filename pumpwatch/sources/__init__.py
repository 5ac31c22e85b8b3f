"""Readers for the landed feed tables, envelopes, saved state files and the message log."""
