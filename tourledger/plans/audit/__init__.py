"""Audit log jobs: change activity and point-in-time history."""
