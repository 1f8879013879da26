"""Ingestion, build and publish jobs, and the nightly and weekly pipelines that orchestrate them.

Every step is idempotent, so an interrupted job can be resumed by
rerunning it.
"""
