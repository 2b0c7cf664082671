"""DataFrame operators: rates, rolling statistics, sample grids, screens and summaries."""
