"""Batch jobs and the named reports over a folder of the project's tables."""
