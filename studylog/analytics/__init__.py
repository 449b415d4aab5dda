"""Reports on study behaviour and retention."""
