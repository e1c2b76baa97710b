"""Jobs: entry points that read tables, run the operators and publish the results.

Every job publishes through a store, so it is safe to interrupt at any point and rerun.
"""
