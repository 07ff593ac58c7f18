"""Competitor-price analytics on Spark.

From scraped competitor price observations and recent sales totals, the
library stages one daily price row per SKU attribute set and market,
labels delivery-speed tiers, builds a price fact with carried-forward
prices, observed flags, price changes, margins and positions against every
competitor, and summarises scrape coverage and revenue.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
