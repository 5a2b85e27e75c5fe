"""Named jobs over a folder of crawl tables, each a function of (spark, folder)."""
