"""DataFrame-to-DataFrame steps of the warehouse and its reports."""
