"""Lightweight models trained on past enrichments to reduce model calls and fill gaps in enrichment results."""
