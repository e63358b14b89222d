"""curvematch: least-squares curve matching on Spark.

Given noisy measured series and a catalogue of tabulated candidate curves, the
library picks for every series the candidate with the least sum of squared
residuals, derives an acceptance band from that fit (largest residual times
the square root of 2) and labels test points with the nearest chosen curve
whose band holds them.  Around that core it validates and quarantines dirty
inputs, parses raw CSV uploads, stores result tables and reports on fits and
matches, in batch and as Structured Streaming jobs.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
