"""Multi-step jobs that read from and write to storage."""
