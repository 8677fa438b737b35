"""Change detection between consecutive exports, monthly fetches and builds."""
