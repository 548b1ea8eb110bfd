"""Training jobs that log their reports and write models and additional tables under ``output_dir``."""
