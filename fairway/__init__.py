"""fairway: vessel movement analytics on Apache Spark.

Reads ship position reports (AIS) and planned routes, lays a spatial grid over
the reports, matches reports to routes, votes on the route each vessel follows
and scores vessel tracks against routes with lock-step distance, dynamic time
warping and longest common subsequence.  Every operator is a function from
DataFrames to a lazy DataFrame; the streaming jobs reuse the same column
expressions on live feeds.
"""

from fairway.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
