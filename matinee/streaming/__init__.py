"""Streaming jobs. Each processes all available input files and returns its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. No job sets a watermark,
so late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries. ``files_per_batch`` limits the size of a micro-batch.
"""
