"""End-to-end jobs taking (spark, tables) and returning their result DataFrame."""
