"""Ingest retailer feeds and workbooks into the master table."""
