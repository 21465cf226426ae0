"""DataFrame -> DataFrame operators of the preparation and analysis jobs."""
