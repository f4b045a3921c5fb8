"""Models that infer values not covered by static defaults and alias lists."""
