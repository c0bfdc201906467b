"""Batch jobs.

Each job reads from input paths, writes named tables to an output directory and returns its main
result as stored. A rerun overwrites those tables and leaves the rest of the directory unchanged.
"""
