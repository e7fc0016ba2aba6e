"""Column expressions (``Column -> Column``) and the survey code tables."""
