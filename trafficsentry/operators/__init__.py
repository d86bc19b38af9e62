"""DataFrame-to-DataFrame operators of the detection, enrichment and audit jobs."""
