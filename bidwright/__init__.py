"""Keyword bid pricing for search advertising, written as Spark DataFrame jobs.

The package rolls keyword conversions up a hierarchy (keyword text, ad group,
vehicle, model, market), prices every keyword text or keyword id from the
finest level with enough evidence, adjusts the price for stock and market,
caps it, and writes a bid upload file.  Everything is a DataFrame-in,
DataFrame-out transformation built from Spark's own functions.

Layout:

- ``schemas``: the fixed schemas and file names of the inputs.
- ``sources``: reading the input tables, CSV loads, versioned publishing.
- ``functions``: column expressions shared by the operators (parsing the ad
  group name, case folding, conversion-rate aggregates, number formats).
- ``operators``: rollups, lookups, bid rules and data checks.
- ``plans``: whole jobs (pricing runs, uploads, loads, daily-report merges)
  and the named jobs that take a Spark session and a folder of tables.
- ``streaming``: Structured Streaming jobs over the daily keyword report.
"""

__all__ = ["schemas"]
