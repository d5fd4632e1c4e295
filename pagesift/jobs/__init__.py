"""Batch jobs that read from input paths and write to output paths. Run them with `python -m pagesift`."""
