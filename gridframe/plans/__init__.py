"""Jobs that build hourly feature tables from raw feeds and keep them up to date."""
