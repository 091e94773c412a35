"""Reports on engagement and duplicate comments."""
