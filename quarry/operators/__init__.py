"""Reusable operators: top-k, numbering, graphs, similarity join, as-of join, sentiment, smoothing."""
