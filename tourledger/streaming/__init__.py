"""Streaming jobs that incrementally update tables from exports, requests and audit entries.

No job uses a watermark: data can arrive days late and must still be processed.
"""
