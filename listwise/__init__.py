"""listwise: a Spark-native data-quality engine for business-listing and product feeds.

Listing rows arrive from many differently shaped CSV files. listwise maps them to declared
schemas, normalises names, phones, websites, states, cities and categories, validates rows
against selectable rule-sets, finds and removes duplicates on several keys, and moves the
data through raw, clean and master tiers with insert-ignore and upsert writes, in batch and
as a file stream. On top of the tiers it computes profiling, duplicate-audit, pivot, trend
and top-k reports.

Everything is written as DataFrame operators and Column expressions so that Catalyst and
adaptive query execution choose the physical plan.
"""

__version__ = "0.1.0"
