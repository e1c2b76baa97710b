"""DataFrame-to-DataFrame transformations that do not depend on storage paths or the current date.

The data is skewed: one user may account for a third of all rows. Rows are therefore aggregated to
one per user and day before any per-user window is applied. Each per-user window partition, like
each per-habit one, is then bounded by the number of days.
"""
