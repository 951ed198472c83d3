"""Jobs over a folder of stored tables. Each job takes (spark, root) and returns a DataFrame."""
