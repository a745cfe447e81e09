"""Structured Streaming jobs: continuous decode, ingest, export and reports.

Every job reads new Parquet files of a table as micro-batches, keeps its
progress and state in a checkpoint folder, and writes through an exactly-once
sink, so a stopped or failed job resumes where it left off with no row lost or
written twice.
"""
