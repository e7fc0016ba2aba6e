"""``DataFrame -> DataFrame`` operators for survey tables."""
