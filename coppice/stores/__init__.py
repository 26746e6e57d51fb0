"""Stores shared between jobs: runs, model versions, saved forests and dataset snapshots."""
