"""The cleaning job and three reports over the raw log read as a stream.

Every job reads new log files from a folder with Structured Streaming,
checkpoints its progress, and writes each micro-batch exactly once, so a
stopped job restarts from its checkpoint without losing or repeating rows.
No watermark is set: the contracts count late rows however late they come.
"""
