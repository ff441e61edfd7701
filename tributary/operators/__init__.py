"""DataFrame-in, DataFrame-out operators: quality, upserts, CDC, history, layout."""
