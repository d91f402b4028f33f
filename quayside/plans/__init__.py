"""Batch jobs that read stored lake layers and write the downstream ones."""
