"""Readers and writers: delivered call records, ad requests, seed labels."""
