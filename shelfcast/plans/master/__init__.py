"""Maintain, audit and summarize the existing master table."""
