"""DataFrame-to-DataFrame steps of the publishing jobs."""
