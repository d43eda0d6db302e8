"""End-to-end jobs that read inputs and write reports, models and incrementally maintained tables."""
