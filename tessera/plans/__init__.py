"""Jobs over the project's tables. Each job takes (spark, data_dir) and returns a DataFrame."""
