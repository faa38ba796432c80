"""Batch jobs that publish to a store and resume from where their last run ended."""
