"""Structured Streaming jobs of the alert pipeline.

readings topic -> route_alerts -> alerts topic -> enrich -> enriched topic
-> store_enriched -> Parquet predictions table; or all of it as one
resumable query (`readings_to_predictions`).
"""
