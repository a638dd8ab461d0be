"""Boosted-tree delinquency model: training, scoring and tree attribution."""
