"""Multi-step batch pipelines that publish tables."""
