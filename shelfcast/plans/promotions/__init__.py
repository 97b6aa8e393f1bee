"""The promotion calendar and its effect on sales."""
