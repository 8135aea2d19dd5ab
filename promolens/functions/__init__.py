"""Column-expression helpers: parsing raw text, ratios, rounding and tiers."""
