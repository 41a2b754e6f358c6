"""Structured Streaming jobs that incrementally update tables as files and feed rows arrive.

Reports can arrive up to fifteen months late and must still be processed, so no job sets a watermark.
"""
