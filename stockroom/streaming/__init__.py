"""Structured Streaming jobs: snapshot ingestion, cart probes, listing pages, revenue and alerts.

Every stream reads files as they land, keeps its progress in a checkpoint, and
applies each micro-batch idempotently, so a stop and restart neither loses nor
repeats work, and a replayed micro-batch leaves the same tables behind.
"""
