"""The weather domain: hourly readings per city, their daily summary, and audits of the feed."""
