"""DataFrame-to-DataFrame operators for place and school directory work."""
