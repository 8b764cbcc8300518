"""DataFrame -> DataFrame operators of the batch and streaming jobs."""
