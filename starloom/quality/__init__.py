"""Data quality: constraint checks, fact table audits, profiling and duplicate account detection."""
