"""DataFrame operators of the crawl engine, grouped by the stage they serve."""
