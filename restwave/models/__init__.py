"""Linear mixed models fitted by maximum likelihood as Spark aggregations."""
