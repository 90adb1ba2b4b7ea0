"""Jobs over a case store: each takes (spark, store folder) and returns a DataFrame."""
