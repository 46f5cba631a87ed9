"""Column expressions for the text formats of the crawl and for factor vectors."""
