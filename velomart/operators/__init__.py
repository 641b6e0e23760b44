"""General DataFrame operators: keyed selection, appends, upserts, joins and checks.

They take key and column names as arguments; the bike-share plans supply them.
"""
