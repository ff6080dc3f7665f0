"""Structured Streaming versions of the ingest and feature jobs.

Delivered files are picked up as they land in an input folder. Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where
it stopped, and writes each micro-batch's output under its batch id with
overwrite: a batch replayed after a failure replaces its own earlier
attempt instead of adding copies.
"""
