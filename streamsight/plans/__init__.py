"""End-to-end analyses, each a function of (spark, base location of the tables)."""
