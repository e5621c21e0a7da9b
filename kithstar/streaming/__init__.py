"""Structured Streaming jobs.

Every job stores its checkpoints in its output directory, so restarting with the same directory
resumes without losing or duplicating rows. No job sets a watermark: late data is never dropped,
and the final result does not depend on arrival order or micro-batch boundaries.
"""
