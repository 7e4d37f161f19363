"""Structured Streaming jobs that incrementally update result tables.

No job uses a watermark, because revisions and duplicates can arrive arbitrarily late and must
still be handled. State is therefore retained for every key and limited to a few fields.
"""
