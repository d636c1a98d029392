"""DataFrame-to-DataFrame operations: the sales view, cleansing, reports."""
