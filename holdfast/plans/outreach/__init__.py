"""Risk tiers and call lists."""
