"""Modeling jobs based on usage data: risk scoring, usage clustering and duplicate matching."""
