"""Structured Streaming jobs over the arriving raw sales feed."""
