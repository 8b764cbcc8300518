"""monutally: place resolution, coverage reports and contributor leaderboards for a
heritage-monument photo contest, built on Spark DataFrames and Structured Streaming.

The batch side cleans free-text place names, resolves legacy territorial codes to
current ones through a crosswalk and a gazetteer, audits what does not resolve and
reports counts and picture coverage per administrative unit. The streaming side turns
upload feeds into cumulative and event-time-windowed leaderboards.
"""

from monutally.scheme import DEFAULT_SCHEME, CodeScheme

__all__ = ["CodeScheme", "DEFAULT_SCHEME"]
