"""Multi-step pipelines: model builds, the daily refresh and the quarter-end close."""
