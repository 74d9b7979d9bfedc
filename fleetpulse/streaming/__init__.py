"""Structured Streaming: the pipeline's operators as checkpointed streaming queries.

``queries`` builds the streams and their exactly-once sinks (stateless
enrichment and alerts, watermarked window averages, per-car anomaly lags kept
across micro-batches, the legacy per-batch detector); ``control`` runs a query
to the end of its input, or stops it after some batches so it can resume.
"""
