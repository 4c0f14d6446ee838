"""Named table builds over an input folder: each takes (spark, folder)."""
