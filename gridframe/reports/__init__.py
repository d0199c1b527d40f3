"""Reports on the feeds and the stored tables: data quality, forecast error, load and prices."""
