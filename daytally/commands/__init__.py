"""Apply feeds of user commands to the stored tables.

A feed is processed in three steps. *Validation* parses text fields and sets a rejection ``reason``
on commands that violate a row-level rule. *Conflict resolution* sets a reason on commands that
conflict with stored rows or earlier commands. The accepted commands, those with no reason, then
become *changes*: rows to upsert, with ``deleted`` marking tombstones.
"""
