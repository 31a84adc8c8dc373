"""Streaming tables that are updated incrementally as files of result entries or picks arrive.

No watermarks are used, so late data is never dropped. Each micro-batch writes one version of each
table, identified by the batch ID, so a stream can stop at any point and resume without losing or
duplicating rows.
"""
