"""moodtick: social-media sentiment against daily share-price direction, on Spark.

Posts land as nested JSON, are routed to companies by keyword, classified by a
character n-gram sentiment model and rolled up into reach-weighted daily measures.
Those measures, joined with market quotes on a trading calendar, feed per-company
direction models whose predictions are scored against what the market did.

Every job is a DataFrame plan: Catalyst decides joins and pushdown, and Python
only supplies small per-batch helpers where Spark has no built-in operator.
"""

__version__ = "0.1.0"
