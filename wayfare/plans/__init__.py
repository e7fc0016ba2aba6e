"""Survey jobs of both editions and the reports built on them."""
