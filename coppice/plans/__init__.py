"""Batch jobs for the model lifecycle. Each job reads from and writes to a workspace."""
